WITH staged AS (
    SELECT false AS is_new, * FROM unique_matches
    UNION ALL SELECT true, * EXCLUDE (last_message_id) FROM merged_matches
), totals AS (
    SELECT is_new, season, team_id, sum(goal)::BIGINT AS total,
           sum(goal) = max(sum(goal)) OVER (PARTITION BY is_new, season) AS leads
    FROM (SELECT is_new, season, unnest([home_team_api_id, away_team_api_id]) AS team_id,
                 unnest([home_team_goal, away_team_goal]) AS goal
          FROM staged WHERE season IS NOT NULL)
    GROUP BY is_new, season, team_id
), compared AS (
    SELECT season, team_id,
           max(total) FILTER (NOT is_new) AS old_total, max(total) FILTER (is_new) AS new_total,
           bool_or(leads AND NOT is_new) AS led, bool_or(leads AND is_new) AS leads_now
    FROM totals GROUP BY ALL
), new_teams AS (
    SELECT DISTINCT ON (id) *
    FROM (FROM team_rows UNION ALL SELECT NULL, * FROM team)
    ORDER BY line_id DESC NULLS LAST
), new_names AS (
    SELECT team_api_id AS team_id, first(team_long_name ORDER BY id) AS team
    FROM new_teams GROUP BY ALL
)
SELECT season, team_id, team, old_total, new_total,
       CASE WHEN led AND leads_now THEN 'kept' WHEN leads_now THEN 'gained' ELSE 'lost' END
           AS change,
       season IS NOT DISTINCT FROM (SELECT max(season) FROM merged_matches) AS is_latest
FROM compared LEFT JOIN new_names USING (team_id)
WHERE led OR leads_now
