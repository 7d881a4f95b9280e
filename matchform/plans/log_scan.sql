-- One gameweek of the log: smallest league code, season 2025-26, gameweek 1.
SELECT * FROM prediction_log
WHERE league = (SELECT min(league) FROM prediction_log) AND season = '2025-26' AND gw = 1
