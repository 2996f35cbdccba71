SELECT * FROM measured_players WHERE BMI BETWEEN 18.5 AND 24.9
