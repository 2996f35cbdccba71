SELECT *, total_goal / nullif(sum(total_goal) OVER league_season, 0) AS goal_share
FROM (
    SELECT league_id, season, team_id, league_name, team, sum(scored)::BIGINT AS total_goal
    FROM played_sides LEFT JOIN league_names USING (league_id) LEFT JOIN team_names USING (team_id)
    WHERE league_id IS NOT NULL AND season IS NOT NULL
    GROUP BY ALL
)
WINDOW league_season AS (PARTITION BY league_id, season)
QUALIFY total_goal = max(total_goal) OVER league_season
