WITH RECURSIVE links AS (
    SELECT DISTINCT team_id, opponent_id FROM played_sides
), reached(team_id, hops, nearest_top_team) USING KEY (team_id) AS (
    SELECT team_id, 0::BIGINT, team_id
    FROM played_sides GROUP BY team_id QUALIFY rank() OVER (ORDER BY sum(scored) DESC) <= 10
    UNION ALL
    SELECT opponent_id, min(hops) + 1, min(nearest_top_team)
    FROM reached JOIN links USING (team_id)
    WHERE opponent_id NOT IN (SELECT team_id FROM recurring.reached)
    GROUP BY opponent_id
)
SELECT * FROM (SELECT DISTINCT team_id FROM links) LEFT JOIN reached USING (team_id)
