SELECT season, team_id, team, total_goal
FROM season_chart
WHERE place = 1 AND total_goal IS NOT NULL
ORDER BY season NULLS FIRST
