SELECT id, league, snapshot_at, commence_time, home_team, away_team, avgh, avgd, avga, avg_over_25,
       avg_under_25, n_bookmakers
FROM cons
