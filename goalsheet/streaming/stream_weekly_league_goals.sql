SELECT league_id, date_trunc('week', date)::DATE AS week_start, count(*) AS nr_matches,
       sum(home_team_goal)::BIGINT AS home_goals, sum(away_team_goal)::BIGINT AS away_goals,
       max(home_team_goal + away_team_goal) AS max_match_goals
FROM played
WHERE league_id IS NOT NULL AND date IS NOT NULL
GROUP BY ALL
