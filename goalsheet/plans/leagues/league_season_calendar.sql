SELECT league_id, season, min(date)::DATE AS first_day, max(date)::DATE AS last_day,
       last_day - first_day AS time_interval, count(DISTINCT date::DATE) AS nr_match_days
FROM match_results
GROUP BY league_id, season
