-- Legacy rebuild: latest non-null run per key, ties to the greatest id.
SELECT league, season, name, gw, team, opponent_team_name, was_home, prob_5plus, prob_6plus,
       actual_points, run_timestamp
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY league, season, name, gw ORDER BY run_timestamp DESC, id DESC) AS rn
    FROM prediction_log WHERE run_timestamp IS NOT NULL)
WHERE rn = 1
