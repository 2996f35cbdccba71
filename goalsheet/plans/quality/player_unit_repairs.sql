SELECT DISTINCT id, height, weight,
       if(height * 100 BETWEEN 140 AND 220, round(height * 100, 2), height) AS repaired_height,
       if(round(weight * 2.205) / 2.205 / pow(repaired_height / 100, 2) BETWEEN 17 AND 29,
          round(weight * 2.205)::BIGINT, weight) AS repaired_weight,
       repaired_weight / 2.205 / pow(repaired_height / 100, 2) AS repaired_bmi
FROM player
WHERE repaired_height <> height OR repaired_weight <> weight
