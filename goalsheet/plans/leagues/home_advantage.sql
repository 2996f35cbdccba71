SELECT league_id, season, count(*) AS nr_matches,
       count(*) FILTER (scored > conceded) AS home_wins,
       count(*) FILTER (scored = conceded) AS draws,
       count(*) FILTER (scored < conceded) AS away_wins,
       home_wins / nr_matches AS home_win_share,
       avg(scored - conceded) AS avg_margin,
       stddev_samp(scored - conceded) AS sd_margin
FROM played_sides
WHERE side = 'home' AND league_id IS NOT NULL AND season IS NOT NULL
GROUP BY league_id, season
