SELECT * FROM merged_matches
