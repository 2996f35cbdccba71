SELECT line_id, id IS NOT NULL AS accepted, team_rows.* EXCLUDE (line_id)
FROM fields LEFT JOIN team_rows USING (line_id)
WHERE kind = 'team' AND text <> 'id,team_api_id,team_long_name,team_short_name'
