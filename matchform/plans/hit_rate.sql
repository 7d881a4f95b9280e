SELECT model, count(*) AS n_gameweeks, avg(overlap / 10.0) AS hit_rate FROM g GROUP BY model
