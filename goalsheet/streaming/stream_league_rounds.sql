WITH marked AS (
    SELECT *, date > lag(date) OVER (PARTITION BY league_id ORDER BY date) + INTERVAL 72 HOURS
               AS opens
    FROM played
    WHERE league_id IS NOT NULL AND date IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY league_id ORDER BY date) AS number
    FROM marked
)
SELECT league_id, min(date) AS first_kickoff, max(date) AS last_kickoff, count(*) AS nr_matches,
       sum(home_team_goal + away_team_goal)::BIGINT AS total_goal
FROM numbered
GROUP BY league_id, number
