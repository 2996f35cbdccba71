SELECT level,
       CASE WHEN level IN ('league_season', 'league', 'country') THEN country_id END AS country_id,
       CASE WHEN level IN ('league_season', 'league') THEN league_id END AS league_id,
       CASE WHEN level IN ('league_season', 'season') THEN season END AS season,
       count(*) AS nr_matches,
       sum(home_team_goal + away_team_goal)::BIGINT AS total_goal,
       total_goal / nr_matches AS goals_per_match
FROM (
    SELECT played.*, country_id,
           unnest(['league_season', 'league', 'country', 'season', 'all']) AS level
    FROM played LEFT JOIN leagues ON leagues.id = league_id
)
GROUP BY 1, 2, 3, 4
