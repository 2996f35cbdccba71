SELECT season, team_id, team AS team_name, total_goal, place AS rank
FROM season_chart
WHERE place = 1
