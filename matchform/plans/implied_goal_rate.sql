-- Per distinct historical match row: margin-free over-2.5 probability and the
-- Poisson rate in [0.1, 8] implying it, found by 60 bisection steps.
WITH RECURSIVE m AS (
    SELECT DISTINCT league, division, home_team, away_team,
           CASE WHEN avg_over_25 > 0 AND avg_under_25 > 0
                THEN (1 / avg_over_25) / (1 / avg_over_25 + 1 / avg_under_25) END AS prob_over_25
    FROM (SELECT DISTINCT * FROM match_odds)
), b AS (
    SELECT league, division, home_team, away_team, prob_over_25,
           0.1::DOUBLE AS lo, 8.0::DOUBLE AS hi, 0 AS i
    FROM m
    UNION ALL
    SELECT league, division, home_team, away_team, prob_over_25,
           CASE WHEN 1 - exp(-(lo + hi) / 2) * (1 + (lo + hi) / 2 + ((lo + hi) / 2) ^ 2 / 2) < prob_over_25
                THEN (lo + hi) / 2 ELSE lo END,
           CASE WHEN 1 - exp(-(lo + hi) / 2) * (1 + (lo + hi) / 2 + ((lo + hi) / 2) ^ 2 / 2) < prob_over_25
                THEN hi ELSE (lo + hi) / 2 END,
           i + 1
    FROM b WHERE i < 60
)
SELECT league, division, home_team, away_team, prob_over_25,
       CASE WHEN prob_over_25 >= 1 - exp(-0.1) * (1 + 0.1 + 0.01 / 2)
             AND prob_over_25 <= 1 - exp(-8.0) * (1 + 8.0 + 64.0 / 2)
            THEN lo END AS match_expected_goals
FROM b WHERE i = 60
