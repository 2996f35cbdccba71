WITH staged AS (
    SELECT 'first' AS stage, * FROM match_results
    UNION ALL SELECT 'replaced', * EXCLUDE (last_message_id) FROM merged_matches
), totals AS (
    SELECT stage, team_id, sum(goal)::BIGINT AS total_goal
    FROM (SELECT stage, unnest([home_team_api_id, away_team_api_id]) AS team_id,
                 unnest([home_team_goal, away_team_goal]) AS goal FROM staged)
    GROUP BY ALL
), best AS (
    SELECT *, rank() OVER (PARTITION BY stage ORDER BY total_goal DESC NULLS LAST) AS rank
    FROM totals QUALIFY rank <= 10
)
SELECT stage, team_id, team AS team_long_name, total_goal, rank,
       count(*) OVER each_stage * (count(*) OVER each_stage - 1) // 2 AS nr_pair,
       (SELECT count(*) FROM measured_players WHERE BMI BETWEEN 18.5 AND 24.9)
           AS nr_players_optimal_BMI
FROM best LEFT JOIN team_names USING (team_id)
WINDOW each_stage AS (PARTITION BY stage)
