-- Five-match form backtested per season: error, top-ten overlap, 6+ precision.
WITH panel AS (
    SELECT DISTINCT * FROM player_rounds WHERE position IS DISTINCT FROM 'AM'
), f AS (
    SELECT *, avg(total_points) OVER (PARTITION BY league, name ORDER BY season, round, kickoff_time, element
                                      ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS form
    FROM panel
), r AS (
    SELECT *, row_number() OVER (PARTITION BY league, season, round ORDER BY form DESC, name, kickoff_time, element) AS rp,
              row_number() OVER (PARTITION BY league, season, round ORDER BY total_points DESC, name, kickoff_time, element) AS ra
    FROM f WHERE form IS NOT NULL
), g AS (
    SELECT season, league, round,
           len(list_intersect(list_distinct(list(name) FILTER (WHERE rp <= 10)),
                              list_distinct(list(name) FILTER (WHERE ra <= 10)))) / 10.0 AS hit,
           count(*) FILTER (WHERE rp <= 10 AND total_points >= 6) / 10.0 AS prec
    FROM r GROUP BY ALL
), e AS (
    SELECT season, count(*) AS n, avg(abs(total_points - form)) AS mae,
           count(*) FILTER (WHERE minutes >= 60) AS n_60,
           avg(abs(total_points - form)) FILTER (WHERE minutes >= 60) AS mae_60
    FROM f WHERE form IS NOT NULL GROUP BY season
)
SELECT e.season, n, mae, n_60, mae_60, avg(hit) AS hit_rate_10, avg(prec) AS precision_10
FROM e JOIN g USING (season) GROUP BY e.season, n, mae, n_60, mae_60
