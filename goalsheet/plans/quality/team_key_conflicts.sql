SELECT team_api_id, count(*) AS nr_rows, list_sort(list(DISTINCT id)) AS ids,
       count(DISTINCT team_long_name) AS nr_names,
       (SELECT count(DISTINCT all_sides.id) FROM all_sides
        WHERE team_id = team_api_id) AS nr_matches
FROM team
WHERE team_api_id IS NOT NULL
GROUP BY team_api_id
HAVING count(*) > 1
