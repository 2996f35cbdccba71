SELECT match_results.*, league_name, host.team AS home_team, guest.team AS away_team
FROM match_results
LEFT JOIN league_names USING (league_id)
LEFT JOIN team_names AS host ON host.team_id = home_team_api_id
LEFT JOIN team_names AS guest ON guest.team_id = away_team_api_id
