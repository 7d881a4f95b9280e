-- The log without rows lacking a price.
SELECT * FROM prediction_log WHERE price IS NOT NULL
