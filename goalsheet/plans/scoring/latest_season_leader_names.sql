SELECT season, team_id, team
FROM season_chart
WHERE place = 1 AND season IS NOT DISTINCT FROM (SELECT season FROM season_numbers WHERE number = 1)
