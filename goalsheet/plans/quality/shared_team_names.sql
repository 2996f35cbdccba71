SELECT name_key, count(DISTINCT team_api_id) AS nr_teams,
       list_sort(list(DISTINCT team_api_id)) AS team_api_ids,
       count(DISTINCT team_long_name) AS nr_spellings
FROM team_name_keys
WHERE team_api_id IS NOT NULL AND name_key <> ''
GROUP BY name_key
HAVING nr_teams > 1
