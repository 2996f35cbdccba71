WITH pairings AS (
    SELECT league_id, season, home_team_api_id AS host, away_team_api_id AS guest, count(*) AS n
    FROM unique_matches
    WHERE league_id IS NOT NULL AND season IS NOT NULL AND home_team_api_id <> away_team_api_id
    GROUP BY ALL
)
SELECT leg.league_id, leg.season,
       len(list_distinct(list(leg.host) || list(leg.guest))) AS nr_teams,
       count(*) AS nr_pairings,
       nr_teams * (nr_teams - 1) - nr_pairings AS nr_missing,
       count(*) FILTER (back.n IS NULL) AS nr_without_return,
       sum(leg.n - 1)::BIGINT AS nr_surplus
FROM pairings AS leg
LEFT JOIN pairings AS back
  ON back.league_id = leg.league_id AND back.season = leg.season
 AND back.host = leg.guest AND back.guest = leg.host
GROUP BY 1, 2
