SELECT league_id, season, league_name, count(*) AS nr_matches,
       median(count(*)) OVER (PARTITION BY league_id) AS median_matches
FROM unique_matches LEFT JOIN league_names USING (league_id)
WHERE league_id IS NOT NULL AND season IS NOT NULL
GROUP BY 1, 2, 3
QUALIFY nr_matches < median_matches / 2
