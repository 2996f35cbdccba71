WITH checked AS (
    SELECT id,
           league_id IS NULL OR season IS NULL OR date IS NULL
               OR home_team_api_id IS NULL OR away_team_api_id IS NULL AS missing_field,
           home_team_goal IS NULL OR away_team_goal IS NULL AS missing_score,
           home_team_goal < 0 OR away_team_goal < 0 AS negative_score,
           home_team_api_id = away_team_api_id AS same_team,
           season IS NOT NULL AND start_year IS NULL AS bad_season,
           date < make_date(start_year, 7, 1)
               OR date >= make_date(start_year + 1, 7, 1) AS date_outside_season
    FROM unique_matches LEFT JOIN proper_seasons USING (season)
)
SELECT id, rule
FROM (UNPIVOT checked ON COLUMNS(* EXCLUDE id) INTO NAME rule VALUE broken)
WHERE broken
