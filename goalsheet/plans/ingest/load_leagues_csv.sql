SELECT line_id, id IS NOT NULL AS accepted, league_rows.* EXCLUDE (line_id)
FROM fields LEFT JOIN league_rows USING (line_id)
WHERE kind = 'league' AND text <> 'id,country_id,name'
