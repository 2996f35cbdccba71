SELECT count(*) FILTER (BMI NOT BETWEEN 18.5 AND 24.9) AS nr_players_non_optimal_BMI
FROM measured_players
