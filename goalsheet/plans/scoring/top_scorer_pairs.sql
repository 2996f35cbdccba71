WITH best AS (SELECT team_id FROM all_time_chart WHERE place <= 10)
SELECT team_id_a, team_id_b
FROM best AS higher(team_id_a) JOIN best AS lower(team_id_b) ON team_id_b < team_id_a
