SELECT season, home_team_goal, away_team_goal, count(*) AS nr_matches,
       count(*) / sum(count(*)) OVER (PARTITION BY season) AS share,
       rank() OVER (PARTITION BY season ORDER BY count(*) DESC) AS rank
FROM played
WHERE season IS NOT NULL
GROUP BY 1, 2, 3
