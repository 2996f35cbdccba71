WITH match_days AS (
    SELECT DISTINCT league_id, season, date::DATE AS match_day FROM played
), leaders AS (
    SELECT league_id, season, match_day, team_id, sum(scored)::BIGINT AS top_goals
    FROM match_days JOIN played_sides USING (league_id, season)
    WHERE date::DATE <= match_day
    GROUP BY 1, 2, 3, 4
    QUALIFY top_goals = max(top_goals) OVER (PARTITION BY league_id, season, match_day)
)
SELECT league_id, season, match_day, top_goals, count(*) AS nr_leaders, min(team_id) AS leader_id
FROM leaders
GROUP BY ALL
