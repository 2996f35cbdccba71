SELECT team_id, team AS team_long_name, total_goal, place AS rank
FROM all_time_chart
WHERE place <= 10
ORDER BY place, team_id NULLS FIRST
