SELECT league_name, season, count(*) AS nr_matches
FROM unique_matches LEFT JOIN league_names USING (league_id)
GROUP BY ALL
ORDER BY nr_matches, league_name NULLS FIRST, season NULLS FIRST
