-- Share of distinct non-assistant rows reaching 5, 6 and 8 points per season.
WITH d AS (SELECT DISTINCT * FROM player_rounds WHERE position IS DISTINCT FROM 'AM'),
t AS (SELECT unnest([5, 6, 8]) AS threshold)
SELECT season, threshold, count(*) AS n_rows, count(*) FILTER (WHERE total_points >= threshold) AS n_positive,
       count(*) FILTER (WHERE total_points >= threshold) / count(*) AS positive_rate
FROM d, t GROUP BY season, threshold
