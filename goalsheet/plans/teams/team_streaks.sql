WITH spelled AS (
    SELECT team_id,
           string_agg(['L', 'D', 'W'][sign(scored - conceded) + 2], '' ORDER BY date, id)
               AS results,
           string_agg(if(scored > 0, 'G', '0'), '' ORDER BY date, id) AS scoring
    FROM played_sides
    WHERE date IS NOT NULL
    GROUP BY team_id
)
SELECT team_id,
       list_max([length(run) FOR run IN regexp_split_to_array(results, '[LD]')]) AS longest_winning,
       list_max([length(run) FOR run IN split(results, 'L')]) AS longest_unbeaten,
       list_max([length(run) FOR run IN split(scoring, '0')]) AS longest_scoring,
       length(split(results, 'L')[-1]) AS current_unbeaten
FROM spelled
