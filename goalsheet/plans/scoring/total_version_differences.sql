SELECT season, team_id, home.goals AS home_goal, away.goals AS away_goal,
       coalesce(home.goals, away.goals) AS total_goal,
       CASE WHEN home.side IS NULL THEN 'no_home_match'
            WHEN away.side IS NULL THEN 'no_away_match'
            ELSE 'no_score' END AS cause
FROM (FROM side_sums WHERE side = 'home') AS home
FULL JOIN (FROM side_sums WHERE side = 'away') AS away USING (season, team_id)
WHERE season IS NOT NULL AND team_id IS NOT NULL AND (home.goals IS NULL) <> (away.goals IS NULL)
