SELECT season, team_id, team, total_goal
FROM season_chart JOIN season_numbers USING (season)
WHERE place = 1 AND number = 1
