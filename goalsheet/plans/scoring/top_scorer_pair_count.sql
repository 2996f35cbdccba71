WITH best AS (SELECT team_id FROM all_time_chart WHERE place <= 10)
SELECT (SELECT n * (n - 1) // 2 FROM (SELECT count(*) AS n FROM best)) AS nr_pair,
       count(*) AS nr_pair_listed
FROM best AS higher(team_id_a) JOIN best AS lower(team_id_b) ON team_id_b < team_id_a
