WITH plausible AS (
    SELECT DISTINCT ON (id) * FROM player WHERE height BETWEEN 140 AND 220
), line AS (
    SELECT regr_slope(weight, height) AS slope, regr_intercept(weight, height) AS intercept
    FROM plausible WHERE weight > 0 HAVING count(DISTINCT height) > 1
)
SELECT id, height, intercept + slope * height AS predicted_weight,
       predicted_weight / 2.205 / pow(height / 100, 2) AS predicted_bmi, slope, intercept
FROM plausible LEFT JOIN line ON true
WHERE weight IS NULL OR weight <= 0
