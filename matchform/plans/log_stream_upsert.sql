-- The log after applying every scored run in run order: each key keeps the
-- first fixture row of the latest run holding it and its stored actual points.
WITH chosen AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY league, season, gw, name
            ORDER BY run_timestamp DESC, was_home DESC, opponent_team_name, kickoff_time) AS rn
        FROM prediction_batch) WHERE rn = 1
), stored AS (
    SELECT league, season, name, gw, actual_points FROM (
        SELECT *, row_number() OVER (
            PARTITION BY league, season, name, gw
            ORDER BY run_timestamp DESC NULLS LAST, id DESC) AS rn
        FROM prediction_log) WHERE rn = 1
)
SELECT l.league, l.season, l.gw, l.name, l.position, l.team, l.opponent_team_name, l.was_home,
       l.price, l.prob_5plus, l.prob_6plus, l.actual_points, l.run_timestamp
FROM prediction_log l
WHERE NOT EXISTS (SELECT 1 FROM chosen c WHERE c.league = l.league AND c.season = l.season
                  AND c.name = l.name AND c.gw = l.gw)
UNION ALL
SELECT c.league, c.season, c.gw, c.name, c.position, c.team, c.opponent_team_name, c.was_home,
       c.price, c.prob_5plus, c.prob_6plus, s.actual_points, c.run_timestamp
FROM chosen c LEFT JOIN stored s
  ON s.league = c.league AND s.season = c.season AND s.name = c.name AND s.gw = c.gw
