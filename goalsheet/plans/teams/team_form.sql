SELECT id AS match_id, team_id, count(*) OVER recent AS nr_previous,
       3 * count(*) FILTER (scored > conceded) OVER recent
           + count(*) FILTER (scored = conceded) OVER recent AS form_points,
       coalesce(sum(scored) OVER recent, 0)::BIGINT AS form_goals_for,
       coalesce(sum(conceded) OVER recent, 0)::BIGINT AS form_goals_against,
       date::DATE - (max(date) OVER recent)::DATE AS rest_days
FROM played_sides
WHERE date IS NOT NULL
WINDOW recent AS (PARTITION BY team_id ORDER BY date, id ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
