-- Per model and distinct 6+ probability: positives, negatives and the counts
-- scoring at least that much.
WITH c AS (
    SELECT model, prob_6plus AS s, sum(CASE WHEN total_points >= 6 THEN 1 ELSE 0 END) AS pos,
           sum(CASE WHEN total_points >= 6 THEN 0 ELSE 1 END) AS neg
    FROM backtest_scores WHERE prob_6plus IS NOT NULL GROUP BY model, prob_6plus
), cum AS (
    SELECT *, sum(pos) OVER (PARTITION BY model ORDER BY s DESC) AS tp,
              sum(neg) OVER (PARTITION BY model ORDER BY s DESC) AS fp,
              sum(pos) OVER (PARTITION BY model) AS P, sum(neg) OVER (PARTITION BY model) AS N
    FROM c
)
