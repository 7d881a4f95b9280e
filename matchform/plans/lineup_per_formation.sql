SELECT league, season, gw, formation, CAST(s.slot AS INTEGER) AS slot, s.p.name AS name,
       s.p.position AS position, s.p.team AS team, s.p.prob AS prob, total_prob
FROM lineups, LATERAL (SELECT unnest(range(1, 12)) AS slot, unnest(taken) AS p) s
