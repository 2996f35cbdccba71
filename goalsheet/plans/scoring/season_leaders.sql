SELECT season, team_id, team, total_goal FROM season_chart WHERE place = 1 AND season = '2015/2016'
