SELECT model, count(*) AS n_gameweeks, avg(overlap) AS mean_overlap, stddev_samp(overlap) AS std_overlap,
       CAST(min(overlap) AS INTEGER) AS min_overlap, CAST(max(overlap) AS INTEGER) AS max_overlap
FROM g GROUP BY model
