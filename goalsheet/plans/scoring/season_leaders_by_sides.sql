SELECT team_id, team AS team_name, home.goals + away.goals AS total_goal
FROM (FROM side_sums WHERE side = 'home') AS home
LEFT JOIN (FROM side_sums WHERE side = 'away') AS away USING (season, team_id)
LEFT JOIN team_names USING (team_id)
WHERE season = '2015/2016'
QUALIFY total_goal IS NOT DISTINCT FROM max(total_goal) OVER ()
