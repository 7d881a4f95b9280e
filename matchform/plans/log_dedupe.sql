-- One row per (league, season, name, gw): latest run, null run timestamp last
-- in ascending order (so it wins), ties to the greatest id.
SELECT league, season, name, gw, id, position, team, opponent_team_name, was_home, price,
       prob_5plus, prob_6plus, actual_points, run_timestamp
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY league, season, name, gw
        ORDER BY run_timestamp DESC NULLS FIRST, id DESC) AS rn
    FROM prediction_log)
WHERE rn = 1
