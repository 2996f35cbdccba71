SELECT *, rank() OVER (
           PARTITION BY league_id, season
           ORDER BY points DESC, goals_for - goals_against DESC, goals_for DESC
       ) AS position
FROM (
    SELECT league_id, season, team_id, team, count(*) AS played,
           count(*) FILTER (scored > conceded) AS won,
           count(*) FILTER (scored = conceded) AS drawn,
           count(*) FILTER (scored < conceded) AS lost,
           sum(scored)::BIGINT AS goals_for, sum(conceded)::BIGINT AS goals_against,
           3 * won + drawn AS points
    FROM played_sides LEFT JOIN team_names USING (team_id)
    WHERE league_id IS NOT NULL AND season IS NOT NULL
    GROUP BY 1, 2, 3, 4
)
