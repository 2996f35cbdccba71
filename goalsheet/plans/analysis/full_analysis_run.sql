SELECT (SELECT max(date)::DATE - min(date)::DATE FROM match_results) AS time_interval,
       (SELECT count(DISTINCT row(league_id, season)) FROM match_results) AS nr_distinct_seasons,
       (SELECT max(goals)::BIGINT FROM (
            SELECT sum(scored) AS goals FROM all_sides LEFT JOIN league_names USING (league_id)
            WHERE side = 'home' GROUP BY league_name, season
       )) AS top_home_goals,
       count(*) FILTER (BMI BETWEEN 18.5 AND 24.9) AS nr_players_optimal_BMI,
       count(*) FILTER (BMI NOT BETWEEN 18.5 AND 24.9) AS nr_players_non_optimal_BMI,
       (SELECT count(*) FROM team_names) AS nr_team_api_id,
       (SELECT max(season) FROM match_results) AS latest_season,
       (SELECT max(total_goal) FROM season_chart JOIN season_numbers USING (season)
        WHERE number = 1) AS latest_top_goals,
       (SELECT n * (n - 1) // 2
        FROM (SELECT count(*) AS n FROM all_time_chart WHERE place <= 10)) AS nr_pair
FROM measured_players
