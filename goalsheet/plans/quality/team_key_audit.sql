SELECT (SELECT count(*) FROM team) AS total_values,
       (SELECT count(*) FROM (SELECT id FROM team GROUP BY id)) AS nr_team_id,
       (SELECT count(*) FROM team_names) AS nr_team_api_id
