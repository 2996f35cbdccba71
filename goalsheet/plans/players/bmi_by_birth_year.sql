SELECT year(birthday) AS birth_year, count(*) AS nr_players,
       count(*) FILTER (BMI < 18.5) AS nr_under,
       count(*) FILTER (BMI BETWEEN 18.5 AND 24.9) AS nr_optimal,
       count(*) FILTER (BMI > 24.9) AS nr_over,
       median(BMI) AS median_bmi
FROM (SELECT DISTINCT ON (id) * FROM measured_players WHERE BMI IS NOT NULL)
GROUP BY ALL
