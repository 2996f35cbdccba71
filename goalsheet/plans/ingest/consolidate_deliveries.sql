WITH all_leagues AS (
    SELECT DISTINCT ON (id) id AS league_id, name AS league_name
    FROM (FROM league_rows UNION ALL BY NAME FROM leagues) ORDER BY line_id DESC NULLS LAST
), all_teams AS (
    SELECT DISTINCT ON (id) team_api_id
    FROM (FROM team_rows UNION ALL BY NAME FROM team) ORDER BY line_id DESC NULLS LAST
), registered AS (
    FROM all_teams WHERE team_api_id IS NOT NULL
), all_matches AS (
    SELECT DISTINCT ON (id) *
    FROM (FROM match_rows UNION ALL BY NAME FROM match_results
          UNION ALL BY NAME SELECT match_id AS id, * FROM match_feed)
    ORDER BY message_id DESC NULLS LAST, line_id DESC NULLS LAST
)
SELECT league_id, season, league_name, count(*) AS nr_matches,
       count(line_id) AS nr_from_files, count(message_id) AS nr_from_feed,
       count(*) FILTER (
           home_team_api_id IS NOT NULL AND home_team_api_id NOT IN (FROM registered)
           OR away_team_api_id IS NOT NULL AND away_team_api_id NOT IN (FROM registered)
       ) AS nr_unknown_team,
       sum(home_team_goal)::BIGINT AS total_home_team_goal
FROM all_matches LEFT JOIN all_leagues USING (league_id)
WHERE change_type IS DISTINCT FROM 'delete'
GROUP BY league_id, season, league_name
