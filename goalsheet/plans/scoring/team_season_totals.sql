SELECT season, team_id, team, total_goal, place AS rank_score,
       max(total_goal) OVER (PARTITION BY season) AS top_score
FROM season_chart
