WITH repaired AS (
    SELECT m.* REPLACE (coalesce(repaired_season, m.season) AS season,
                        coalesce(repaired_date, m.date) AS date),
           repair IS NOT NULL AS repaired
    FROM unique_matches m LEFT JOIN season_repairs USING (id)
), sound AS (
    SELECT id, min(id) OVER (PARTITION BY date::DATE, home_team_api_id, away_team_api_id) AS kept_id
    FROM repaired JOIN proper_seasons USING (season)
    WHERE league_id IS NOT NULL AND home_team_api_id <> away_team_api_id
      AND home_team_goal >= 0 AND away_team_goal >= 0
      AND date >= make_date(start_year, 7, 1) AND date < make_date(start_year + 1, 7, 1)
)
SELECT id, nr_rows, season, date, repaired,
       CASE WHEN kept_id = id THEN 'kept'
            WHEN kept_id < id THEN 'reentered'
            ELSE 'quarantined' END AS disposition,
       kept_id
FROM repaired
JOIN (SELECT id, count(*) AS nr_rows FROM match_results GROUP BY id) USING (id)
LEFT JOIN sound USING (id)
