, best AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY league, season, gw ORDER BY total_prob DESC, idx) AS r
                   FROM lineups) WHERE r = 1
)
SELECT league, season, gw, CAST(s.slot AS INTEGER) AS slot, formation, s.p.name AS name,
       s.p.position AS position, s.p.team AS team, s.p.prob AS prob, total_prob
FROM best, LATERAL (SELECT unnest(range(1, 12)) AS slot, unnest(taken) AS p) s
