SELECT model, CAST(any_value(P) + any_value(N) AS BIGINT) AS n, CAST(any_value(P) AS BIGINT) AS n_positive,
       CASE WHEN any_value(P) > 0 AND any_value(N) > 0
            THEN sum(pos * (N - fp + neg / 2.0)) / (any_value(P) * any_value(N)) END AS auc
FROM cum GROUP BY model
