SELECT season, team_id, team, total_goal
FROM season_chart JOIN season_numbers USING (season)
WHERE place <= 3 AND number BETWEEN 2 AND 3
ORDER BY number, place, team_id NULLS FIRST
