SELECT season, team_id, count(*) AS nr_matches, sum(scored)::BIGINT AS total_goal
FROM (
    SELECT season, unnest([home_team_api_id, away_team_api_id]) AS team_id,
           unnest([home_team_goal, away_team_goal]) AS scored
    FROM last_messages
    WHERE change_type <> 'delete' AND season IS NOT NULL
      AND home_team_api_id <> away_team_api_id AND home_team_goal >= 0 AND away_team_goal >= 0
)
GROUP BY ALL
