SELECT model, 5 AS n, avg(hits_5 / 5.0) AS precision FROM g GROUP BY model
UNION ALL SELECT model, 10, avg(hits_10 / 10.0) FROM g GROUP BY model
UNION ALL SELECT model, 15, avg(hits_15 / 15.0) FROM g GROUP BY model
