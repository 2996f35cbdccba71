SELECT id, height, weight, BMI, if(BMI < q1, 'low', 'high') AS side, q1, q3
FROM (
    SELECT *, quantile_disc(BMI, 0.25) OVER () AS q1, quantile_disc(BMI, 0.75) OVER () AS q3
    FROM (SELECT DISTINCT ON (id) * FROM measured_players)
)
WHERE BMI NOT BETWEEN q1 - 3 * (q3 - q1) AND q3 + 3 * (q3 - q1)
