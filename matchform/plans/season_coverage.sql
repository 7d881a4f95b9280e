-- Rows per season carrying an expected-goals value (null and NaN are missing).
SELECT season, count(*) AS n_rows,
       count(*) FILTER (WHERE expected_goals IS NOT NULL AND NOT isnan(expected_goals)) AS n_present
FROM player_rounds GROUP BY season
