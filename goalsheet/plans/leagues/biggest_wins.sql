SELECT id, league_id, season, team_id AS winner_id, opponent_id AS loser_id,
       scored AS winner_goals, scored - conceded AS margin,
       rank() OVER (PARTITION BY league_id, season ORDER BY margin DESC, scored DESC) AS rank
FROM played_sides
WHERE scored > conceded AND league_id IS NOT NULL AND season IS NOT NULL
QUALIFY rank <= 3
