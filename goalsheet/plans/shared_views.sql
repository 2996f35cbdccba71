-- Views that the other statements build on.
WITH unique_matches AS (
    SELECT DISTINCT ON (id) * FROM match_results
), played AS (
    SELECT * FROM unique_matches
    WHERE home_team_api_id <> away_team_api_id AND home_team_goal >= 0 AND away_team_goal >= 0
), played_sides AS (
    SELECT id, league_id, season, date,
           unnest(['home', 'away']) AS side,
           unnest([home_team_api_id, away_team_api_id]) AS team_id,
           unnest([away_team_api_id, home_team_api_id]) AS opponent_id,
           unnest([home_team_goal, away_team_goal]) AS scored,
           unnest([away_team_goal, home_team_goal]) AS conceded
    FROM played
), all_sides AS (
    SELECT id, league_id, season, date,
           unnest(['home', 'away']) AS side,
           unnest([home_team_api_id, away_team_api_id]) AS team_id,
           unnest([home_team_goal, away_team_goal]) AS scored
    FROM match_results
), league_names AS (
    SELECT id AS league_id, name AS league_name FROM leagues
), team_names AS (
    SELECT team_api_id AS team_id, first(team_long_name ORDER BY id) AS team
    FROM team WHERE team_api_id IS NOT NULL GROUP BY ALL
), team_name_keys AS (
    SELECT *, trim(regexp_replace(lower(team_long_name), ' +', ' ', 'g'), ' ') AS name_key
    FROM team
), season_numbers AS (
    SELECT season, row_number() OVER (ORDER BY season DESC NULLS LAST) AS number
    FROM match_results GROUP BY season
), proper_seasons AS (
    SELECT printf('%04d/%04d', range, range + 1) AS season, range AS start_year FROM range(9999)
), season_chart AS (
    SELECT *, rank() OVER (PARTITION BY season ORDER BY total_goal DESC NULLS LAST) AS place
    FROM (SELECT season, team_id, sum(scored)::BIGINT AS total_goal FROM all_sides GROUP BY ALL)
    LEFT JOIN team_names USING (team_id)
), all_time_chart AS (
    SELECT *, rank() OVER (ORDER BY total_goal DESC NULLS LAST) AS place
    FROM (SELECT team_id, sum(scored)::BIGINT AS total_goal FROM all_sides GROUP BY ALL)
    LEFT JOIN team_names USING (team_id)
), side_sums AS (
    SELECT season, side, team_id, sum(scored)::BIGINT AS goals FROM all_sides GROUP BY ALL
), measured_players AS (
    SELECT *, kg_weight / nullif(m_height * height / 100, 0) AS BMI
    FROM (SELECT *, weight::DOUBLE / 2.205 AS kg_weight, height / 100 AS m_height FROM player)
), last_messages AS (
    SELECT DISTINCT ON (match_id) * FROM match_feed ORDER BY message_id DESC
)
