SELECT id, league, home_team, away_team, snapshot_at, n_bookmakers,
       (avgh IS NOT NULL AND avgd IS NOT NULL AND avga IS NOT NULL) AS has_result,
       (avg_over_25 IS NOT NULL AND avg_under_25 IS NOT NULL) AS has_totals
FROM cons
WHERE NOT (avgh IS NOT NULL AND avgd IS NOT NULL AND avga IS NOT NULL)
   OR NOT (avg_over_25 IS NOT NULL AND avg_under_25 IS NOT NULL)
