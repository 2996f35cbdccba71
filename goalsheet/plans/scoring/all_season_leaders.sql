SELECT season, team_id, team, total_goal FROM season_chart WHERE place = 1
ORDER BY season DESC NULLS LAST
