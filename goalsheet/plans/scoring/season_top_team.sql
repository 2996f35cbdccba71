SELECT season, team_id, team, total_goal
FROM season_chart
WHERE season = '2015/2016'
ORDER BY place, team_id NULLS FIRST
LIMIT 1
