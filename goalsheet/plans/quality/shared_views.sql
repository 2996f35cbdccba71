-- The evident repairs of season labels and dates.
WITH dated_matches AS (
    SELECT *, year(date - INTERVAL 6 MONTHS) AS dated,
           date + to_years(coalesce(start_year - dated, 0)::INT) AS moved
    FROM unique_matches LEFT JOIN proper_seasons USING (season)
    WHERE date IS NOT NULL
), league_calendars AS (
    SELECT league_id, season, min(date)::DATE AS first_day, max(date)::DATE AS last_day
    FROM dated_matches WHERE start_year = dated GROUP BY ALL
), season_repairs AS (
    SELECT id, season, date,
           CASE WHEN season IS NULL THEN 'missing_label'
                WHEN start_year IS NULL THEN 'misspelt_label'
                ELSE 'date_a_year_off' END AS repair,
           if(start_year IS NULL, printf('%d/%d', dated, dated + 1), season) AS repaired_season,
           moved AS repaired_date
    FROM dated_matches LEFT JOIN league_calendars USING (league_id, season)
    WHERE season IS NULL
       OR start_year IS NULL AND trim(season, ' ') LIKE dated || '%'
       OR start_year IN (dated - 1, dated + 1)
          AND moved::DATE BETWEEN first_day AND last_day
          AND date::DATE NOT BETWEEN first_day - 14 AND last_day + 14
)
