WITH figures AS (
    SELECT season, league_name, min(scored) AS fewest, max(scored) AS most,
           sum(scored)::BIGINT AS goals, count(scored) AS scores
    FROM all_sides LEFT JOIN league_names USING (league_id)
    WHERE side = 'home'
    GROUP BY ALL
)
SELECT season, league_name,
       fewest AS min_home_team_goal,
       sign(goals) * ((200 * abs(goals) + scores) // (2 * scores)) / 100 AS avg_home_team_goal,
       (most - fewest) / 2 AS mid_range,
       most AS max_home_team_goal,
       goals AS total_home_team_goal
FROM figures
ORDER BY league_name NULLS FIRST, season NULLS FIRST
