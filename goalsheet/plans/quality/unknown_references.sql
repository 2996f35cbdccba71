SELECT kind, missing_id, count(DISTINCT id) AS nr_matches,
       min(date)::DATE AS first_day, max(date)::DATE AS last_day
FROM (
    SELECT 'league' AS kind, league_id AS missing_id, id, date
    FROM match_results ANTI JOIN league_names USING (league_id)
    UNION ALL
    SELECT 'team', team_id, id, date FROM all_sides ANTI JOIN team_names USING (team_id)
)
WHERE missing_id IS NOT NULL
GROUP BY ALL
