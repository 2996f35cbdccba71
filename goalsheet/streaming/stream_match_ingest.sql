SELECT unique_matches.*, league_name FROM unique_matches LEFT JOIN league_names USING (league_id)
