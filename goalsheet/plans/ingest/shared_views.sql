-- The delivered lines, split into fields and typed, and the matches after the feed.
WITH delivered AS (
    SELECT kind, line_id, regexp_replace(line, '\r$', '') AS text
    FROM (SELECT 'league' AS kind, * FROM leagues_csv
          UNION ALL SELECT 'team', * FROM team_csv
          UNION ALL SELECT 'match', * FROM match_csv)
), fields AS (
    SELECT *,
           list_transform(f, lambda v: coalesce(regexp_full_match(v, '-?\d{1,18}'), true)) AS whole
    FROM (
        SELECT *, CASE WHEN regexp_full_match(text || ',', '(("([^"]|"")*"|[^",]*),)*') THEN
            list_transform(
                regexp_extract_all(text || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
                lambda v: nullif(if(v LIKE '"%', replace(v[2:-2], '""', '"'), v), '')
            ) END AS f
        FROM delivered WHERE text <> ''
    )
), league_rows AS (
    SELECT line_id, try_cast(f[1] AS BIGINT) AS id, try_cast(f[2] AS BIGINT) AS country_id,
           f[3] AS name
    FROM fields
    WHERE kind = 'league' AND len(f) = 3 AND f[1] IS NOT NULL AND whole[1] AND whole[2]
), team_rows AS (
    SELECT line_id, try_cast(f[1] AS BIGINT) AS id, try_cast(f[2] AS BIGINT) AS team_api_id,
           f[3] AS team_long_name, f[4] AS team_short_name
    FROM fields
    WHERE kind = 'team' AND len(f) = 4 AND f[1] IS NOT NULL AND whole[1] AND whole[2]
), match_rows AS (
    SELECT line_id, try_cast(f[1] AS BIGINT) AS id, try_cast(f[2] AS BIGINT) AS league_id,
           f[3] AS season, try_cast(f[4] AS TIMESTAMP) AS date,
           try_cast(f[5] AS BIGINT) AS home_team_api_id,
           try_cast(f[6] AS BIGINT) AS away_team_api_id,
           try_cast(f[7] AS BIGINT) AS home_team_goal, try_cast(f[8] AS BIGINT) AS away_team_goal
    FROM fields
    WHERE kind = 'match' AND len(f) = 8 AND f[1] IS NOT NULL
      AND list_bool_and(whole[1:2] || whole[5:8])
      AND strftime(date, '%Y-%m-%d %H:%M:%S') IS NOT DISTINCT FROM f[4]
), merged_matches AS (
    SELECT *, NULL::BIGINT AS last_message_id
    FROM unique_matches ANTI JOIN last_messages ON match_id = id
    UNION ALL
    SELECT * EXCLUDE (message_id, sent_at, change_type, note), message_id
    FROM last_messages WHERE change_type <> 'delete'
)
