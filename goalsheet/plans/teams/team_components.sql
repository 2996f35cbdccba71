WITH RECURSIVE links AS (
    SELECT DISTINCT team_id, opponent_id FROM played_sides
), labels(team_id, component_id) USING KEY (team_id) AS (
    SELECT DISTINCT team_id, team_id FROM links
    UNION ALL
    SELECT opponent_id, min(labels.component_id)
    FROM labels JOIN links USING (team_id)
    JOIN recurring.labels AS known ON known.team_id = opponent_id
    WHERE labels.component_id < known.component_id
    GROUP BY opponent_id
)
SELECT *, count(*) OVER (PARTITION BY component_id) AS component_size FROM labels
