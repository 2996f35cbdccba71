WITH events AS (
    SELECT *, NULL::BIGINT AS message_id, NULL::TIMESTAMP AS sent_at, true AS stands
    FROM unique_matches
    UNION
    SELECT * EXCLUDE (message_id, sent_at, change_type, note), message_id, sent_at,
           change_type <> 'delete'
    FROM match_feed
), states AS (
    SELECT *, CASE WHEN stands THEN
        (league_id, season, date, home_team_api_id, away_team_api_id, home_team_goal,
         away_team_goal) END AS state
    FROM events
), changes AS (
    FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY id ORDER BY message_id NULLS FIRST)
)
SELECT id, count(state) OVER in_order AS version,
       * EXCLUDE (id, message_id, sent_at, stands, state),
       message_id AS from_message_id, lead(message_id) OVER in_order AS to_message_id,
       sent_at AS valid_from, lead(sent_at) OVER in_order AS valid_to
FROM changes
WINDOW in_order AS (PARTITION BY id ORDER BY message_id NULLS FIRST)
QUALIFY stands
