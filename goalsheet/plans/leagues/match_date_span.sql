SELECT max(date)::DATE - min(date)::DATE AS time_interval FROM match_results
