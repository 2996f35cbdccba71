SELECT count(DISTINCT row(league_id, season)) AS nr_distinct_seasons FROM match_results
