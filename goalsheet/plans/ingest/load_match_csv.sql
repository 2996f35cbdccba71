SELECT line_id, id IS NOT NULL AS accepted, match_rows.* EXCLUDE (line_id)
FROM fields LEFT JOIN match_rows USING (line_id)
WHERE kind = 'match' AND text <>
    'id,league_id,season,date,home_team_api_id,away_team_api_id,home_team_goal,away_team_goal'
