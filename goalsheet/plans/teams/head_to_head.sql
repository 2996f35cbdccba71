SELECT team_id AS team_id_a, opponent_id AS team_id_b, count(*) AS nr_matches,
       count(*) FILTER (scored > conceded) AS wins_a,
       count(*) FILTER (scored = conceded) AS draws,
       count(*) FILTER (scored < conceded) AS wins_b,
       sum(scored)::BIGINT AS goals_a, sum(conceded)::BIGINT AS goals_b, max(date) AS last_meeting
FROM played_sides
WHERE team_id > opponent_id
GROUP BY ALL
