-- Probabilities outside [0, 1] and 6+ above 5+, per gameweek.
SELECT league, season, gw, count(*) AS n_rows,
       count(*) FILTER (WHERE (prob_5plus IS NOT NULL AND (prob_5plus < 0 OR prob_5plus > 1))
                           OR (prob_6plus IS NOT NULL AND (prob_6plus < 0 OR prob_6plus > 1))) AS n_out_of_range,
       count(*) FILTER (WHERE prob_6plus > prob_5plus) AS n_6_above_5
FROM prediction_log GROUP BY league, season, gw
