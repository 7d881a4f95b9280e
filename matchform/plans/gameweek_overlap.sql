-- Per model and gameweek: distinct names in both the predicted and actual top
-- ten, and predicted top-5/10/15 rows reaching six points.
WITH r AS (
    SELECT *,
           row_number() OVER (PARTITION BY model, league, season, round
                              ORDER BY pred_points DESC, name, kickoff_time, element) AS rp,
           row_number() OVER (PARTITION BY model, league, season, round
                              ORDER BY total_points DESC, name, kickoff_time, element) AS ra
    FROM backtest_scores WHERE pred_points IS NOT NULL
), g AS (
    SELECT model, league, season, round,
           len(list_intersect(list_distinct(list(name) FILTER (WHERE rp <= 10)),
                              list_distinct(list(name) FILTER (WHERE ra <= 10)))) AS overlap,
           count(*) FILTER (WHERE rp <= 5 AND total_points >= 6) AS hits_5,
           count(*) FILTER (WHERE rp <= 10 AND total_points >= 6) AS hits_10,
           count(*) FILTER (WHERE rp <= 15 AND total_points >= 6) AS hits_15
    FROM r GROUP BY ALL
)
