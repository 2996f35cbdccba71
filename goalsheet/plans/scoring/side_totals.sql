SELECT team_id, home.goals AS home_goal, away.goals AS away_goal,
       home.goals + away.goals AS total_goal
FROM (FROM side_sums WHERE side = 'home') AS home
LEFT JOIN (FROM side_sums WHERE side = 'away') AS away USING (season, team_id)
WHERE season = '2015/2016'
