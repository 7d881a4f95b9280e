SELECT model, s AS threshold, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp,
       tp / (tp + fp) AS precision, CASE WHEN P > 0 THEN tp / P END AS recall
FROM cum
