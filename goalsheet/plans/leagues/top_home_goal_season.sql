SELECT season, league_name, sum(scored)::BIGINT AS total_home_team_goal
FROM all_sides LEFT JOIN league_names USING (league_id)
WHERE side = 'home'
GROUP BY ALL
ORDER BY 3 DESC NULLS LAST, 1 NULLS FIRST, 2 NULLS FIRST
LIMIT 1
