WITH goals AS (
    SELECT season, unnest([home_team_api_id, away_team_api_id]) AS team_id,
           unnest([home_team_goal, away_team_goal]) AS scored
    FROM match_rows
), names AS (
    SELECT team_api_id AS team_id, first(team_long_name ORDER BY id, line_id DESC) AS team
    FROM team_rows GROUP BY ALL
)
SELECT season, team_id, team, sum(scored)::BIGINT AS total_goal
FROM goals LEFT JOIN names USING (team_id)
GROUP BY 1, 2, 3
QUALIFY total_goal IS NOT DISTINCT FROM max(total_goal) OVER (PARTITION BY season)
