-- Earliest against latest scoring run per league with two or more runs.
WITH runs AS (
    SELECT league, min(run_timestamp) AS run_a, max(run_timestamp) AS run_b
    FROM prediction_batch GROUP BY league HAVING count(DISTINCT run_timestamp) >= 2
), tagged AS (
    SELECT b.*, r.run_a, r.run_b, CASE WHEN b.run_timestamp = r.run_a THEN 'a' ELSE 'b' END AS side
    FROM prediction_batch b JOIN runs r USING (league)
    WHERE b.run_timestamp IN (r.run_a, r.run_b)
), k AS (
    SELECT league, run_a, run_b, gw, name, position, team, opponent_team_name, was_home, kickoff_time,
           count(*) FILTER (WHERE side = 'a') AS na, count(*) FILTER (WHERE side = 'b') AS nb,
           max(price) FILTER (WHERE side = 'a') AS pa, max(price) FILTER (WHERE side = 'b') AS pb,
           max(prob_5plus) FILTER (WHERE side = 'a') AS fa, max(prob_5plus) FILTER (WHERE side = 'b') AS fb,
           max(prob_6plus) FILTER (WHERE side = 'a') AS sa, max(prob_6plus) FILTER (WHERE side = 'b') AS sb
    FROM tagged GROUP BY ALL
), d AS (
    SELECT *, (na > 1 OR nb > 1) AS amb,
           ((pa IS NULL) <> (pb IS NULL) OR abs(pa - pb) > 1e-9
            OR (fa IS NULL) <> (fb IS NULL) OR abs(fa - fb) > 1e-9
            OR (sa IS NULL) <> (sb IS NULL) OR abs(sa - sb) > 1e-9) AS diff
    FROM k
)
SELECT league, run_a, run_b, sum(na)::BIGINT AS n_a, sum(nb)::BIGINT AS n_b,
       count(*) FILTER (WHERE amb) AS n_ambiguous,
       count(*) FILTER (WHERE NOT amb AND nb = 0) AS only_a,
       count(*) FILTER (WHERE NOT amb AND na = 0) AS only_b,
       count(*) FILTER (WHERE na = 1 AND nb = 1 AND coalesce(diff, false)) AS n_differ,
       count(*) FILTER (WHERE na = 1 AND nb = 1 AND NOT coalesce(diff, false)) AS n_same
FROM d GROUP BY league, run_a, run_b
