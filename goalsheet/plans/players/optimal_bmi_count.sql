SELECT count(*) FILTER (BMI BETWEEN 18.5 AND 24.9) AS nr_players_optimal_BMI FROM measured_players
