SELECT season, team_id, team FROM season_chart WHERE place = 1
