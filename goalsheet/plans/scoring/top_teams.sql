SELECT team_id, team AS team_long_name, total_goal
FROM all_time_chart
ORDER BY place, team_id NULLS FIRST
LIMIT 10
