WITH rosters AS (
    SELECT league_id, season, start_year, list(DISTINCT team_id) AS teams
    FROM all_sides JOIN proper_seasons USING (season)
    WHERE team_id IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT later.league_id, later.season, later.teams AS now, earlier.teams AS before,
           unnest(list_distinct(later.teams || earlier.teams)) AS team_id
    FROM rosters AS later JOIN rosters AS earlier
      ON earlier.league_id = later.league_id AND earlier.start_year = later.start_year - 1
)
SELECT league_id, season, team_id, if(team_id IN now, 'joined', 'left') AS movement
FROM compared
WHERE (team_id IN now) <> (team_id IN before)
