-- MAE of each model's points forecast, all rows and players with 60+ minutes.
SELECT model, 'all' AS cohort, count(*) AS n, avg(abs(total_points - pred_points)) AS mae
FROM backtest_scores WHERE pred_points IS NOT NULL GROUP BY model
UNION ALL
SELECT model, 'minutes_60', count(*) FILTER (WHERE minutes >= 60),
       avg(abs(total_points - pred_points)) FILTER (WHERE minutes >= 60)
FROM backtest_scores WHERE pred_points IS NOT NULL GROUP BY model
