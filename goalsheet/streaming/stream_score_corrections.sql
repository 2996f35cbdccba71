WITH scores AS (
    SELECT DISTINCT message_id, match_id, sent_at, home_team_goal AS home, away_team_goal AS away
    FROM match_feed
    WHERE change_type <> 'delete' AND home + away IS NOT NULL
)
SELECT match_id, old.message_id AS old_message_id, new.message_id AS new_message_id,
       new.home - old.home AS home_goal_change, new.away - old.away AS away_goal_change
FROM scores AS old JOIN scores AS new USING (match_id)
WHERE new.message_id > old.message_id
  AND new.sent_at BETWEEN old.sent_at AND old.sent_at + INTERVAL 168 HOURS
  AND (new.home <> old.home OR new.away <> old.away)
