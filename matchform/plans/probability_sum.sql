-- Distribution of de-margined home + draw + away probabilities.
WITH o AS (
    SELECT DISTINCT * FROM match_odds
    WHERE avg_home > 0 AND avg_draw > 0 AND avg_away > 0
), s AS (
    SELECT (1 / avg_home) / (1 / avg_home + 1 / avg_draw + 1 / avg_away)
         + (1 / avg_draw) / (1 / avg_home + 1 / avg_draw + 1 / avg_away)
         + (1 / avg_away) / (1 / avg_home + 1 / avg_draw + 1 / avg_away) AS s
    FROM o
)
SELECT count(s) AS n, avg(s) AS mean, stddev_samp(s) AS std, min(s) AS min,
       quantile_cont(s, 0.25) AS p25, quantile_cont(s, 0.5) AS p50,
       quantile_cont(s, 0.75) AS p75, max(s) AS max
FROM s
