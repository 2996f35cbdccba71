WITH sent AS (
    SELECT * FROM match_feed WHERE sent_at IS NOT NULL
), announcements AS (
    SELECT DISTINCT ON (match_id)
           match_id, message_id AS announcement_id, league_id, date + INTERVAL 48 HOURS AS due_at
    FROM sent
    WHERE change_type <> 'delete' AND date IS NOT NULL
      AND home_team_goal IS NULL AND away_team_goal IS NULL
    ORDER BY message_id DESC
), settled AS (
    SELECT *, (
        SELECT min(sent_at) FROM sent
        WHERE sent.match_id = announcements.match_id AND message_id > announcement_id
          AND (change_type = 'delete' OR home_team_goal + away_team_goal IS NOT NULL)
    ) AS settled_at
    FROM announcements
)
SELECT *, if(settled_at IS NULL, 'missing', 'late') AS status
FROM settled
WHERE coalesce(settled_at, (SELECT max(sent_at) FROM sent)) > due_at
