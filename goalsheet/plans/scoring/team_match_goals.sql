SELECT id AS match_id, season, side, team_id, scored AS goal FROM all_sides
