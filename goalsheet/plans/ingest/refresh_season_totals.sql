SELECT season, team_id,
       coalesce(sum(scored) FILTER (NOT is_new), 0)::BIGINT AS old_total,
       coalesce(sum(scored) FILTER (is_new), 0)::BIGINT AS new_total
FROM (
    SELECT is_new, season, unnest([home_team_api_id, away_team_api_id]) AS team_id,
           unnest([home_team_goal, away_team_goal]) AS scored
    FROM (SELECT false AS is_new, * FROM unique_matches
          UNION ALL BY NAME SELECT true AS is_new, * FROM merged_matches)
)
WHERE season IS NOT NULL AND team_id IS NOT NULL
GROUP BY ALL
HAVING old_total <> new_total
