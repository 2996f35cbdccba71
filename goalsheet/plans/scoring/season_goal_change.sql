WITH yearly AS (
    SELECT team_id, season, start_year, sum(scored)::BIGINT AS goals
    FROM played_sides JOIN proper_seasons USING (season)
    GROUP BY ALL
)
SELECT now.team_id, now.season, now.goals AS total_goal, before.goals AS previous_goal,
       now.goals - before.goals AS goal_change,
       sum(now.goals) OVER (PARTITION BY now.team_id ORDER BY now.season)::BIGINT AS running_goal
FROM yearly AS now
LEFT JOIN yearly AS before
  ON before.team_id = now.team_id AND before.start_year = now.start_year - 1
