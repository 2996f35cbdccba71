WITH sent AS (
    SELECT DISTINCT ON (id) * EXCLUDE (line_id) FROM team_rows ORDER BY line_id DESC
), changed AS (
    FROM sent EXCEPT FROM team
)
SELECT *, if(id IN (SELECT id FROM team), 'updated', 'inserted') AS status FROM changed
UNION ALL
SELECT DISTINCT *, 'unchanged' FROM team ANTI JOIN changed USING (id)
