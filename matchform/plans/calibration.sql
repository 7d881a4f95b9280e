-- 6+ probability bins per model: rows, mean predicted and observed 6+ rate.
SELECT model, bin, bin / 10.0 AS bin_low, (bin + 1) / 10.0 AS bin_high, count(*) AS n,
       avg(prob_6plus) AS mean_prob, avg(CASE WHEN total_points >= 6 THEN 1.0 ELSE 0.0 END) AS observed_rate
FROM (SELECT *, CAST(least(greatest(floor(prob_6plus * 10), 0), 9) AS INTEGER) AS bin
      FROM backtest_scores WHERE prob_6plus IS NOT NULL)
GROUP BY model, bin
