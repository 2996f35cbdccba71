SELECT team_id,
       sum(scored) FILTER (number = 1)::BIGINT AS goals_1,
       sum(scored) FILTER (number = 2)::BIGINT AS goals_2,
       sum(scored) FILTER (number = 3)::BIGINT AS goals_3,
       sum(scored) FILTER (number = 4)::BIGINT AS goals_4,
       sum(scored) FILTER (number = 5)::BIGINT AS goals_5
FROM played_sides JOIN season_numbers USING (season)
WHERE number <= 5
GROUP BY team_id
