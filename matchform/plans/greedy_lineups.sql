-- Greedy elevens: per gameweek and formation, walk the candidates in order
-- (GK, DEF, MID, FWD; 6+ probability descending, name, id) and take one when
-- its position needs players, its club has fewer than 3 taken and its name
-- is not taken yet.
WITH RECURSIVE c AS (
    SELECT league, season, gw, name, position, team, id, prob_6plus AS prob,
           row_number() OVER (PARTITION BY league, season, gw
                              ORDER BY CASE position WHEN 'GK' THEN 0 WHEN 'DEF' THEN 1 WHEN 'MID' THEN 2 ELSE 3 END,
                                       prob_6plus DESC, name, id) AS k
    FROM prediction_log
    WHERE price IS NOT NULL AND prob_6plus IS NOT NULL AND position IN ('GK', 'DEF', 'MID', 'FWD')
), f AS (
    SELECT * FROM (VALUES (0, '3-4-3', 3, 4, 3), (1, '3-5-2', 3, 5, 2), (2, '4-3-3', 4, 3, 3),
                          (3, '4-4-2', 4, 4, 2), (4, '4-5-1', 4, 5, 1), (5, '5-2-3', 5, 2, 3),
                          (6, '5-3-2', 5, 3, 2), (7, '5-4-1', 5, 4, 1)) t(idx, formation, d, m, fw)
), walk AS (
    SELECT g.league, g.season, g.gw, f.idx, f.formation, f.d, f.m, f.fw, 0::BIGINT AS k,
           []::STRUCT(name VARCHAR, position VARCHAR, team VARCHAR, prob DOUBLE)[] AS taken
    FROM (SELECT DISTINCT league, season, gw FROM c) g, f
    UNION ALL
    SELECT w.league, w.season, w.gw, w.idx, w.formation, w.d, w.m, w.fw, c.k,
           CASE WHEN len(list_filter(w.taken, lambda t: t.position = c.position))
                     < CASE c.position WHEN 'GK' THEN 1 WHEN 'DEF' THEN w.d WHEN 'MID' THEN w.m ELSE w.fw END
                 AND len(list_filter(w.taken, lambda t: t.team = c.team)) < 3
                 AND NOT list_contains(list_transform(w.taken, lambda t: t.name), c.name)
                THEN list_append(w.taken, {'name': c.name, 'position': c.position, 'team': c.team, 'prob': c.prob})
                ELSE w.taken END
    FROM walk w JOIN c ON c.league = w.league AND c.season = w.season AND c.gw = w.gw AND c.k = w.k + 1
), done AS (
    SELECT w.* FROM walk w
    JOIN (SELECT league, season, gw, max(k) AS last FROM c GROUP BY ALL) l
      ON l.league = w.league AND l.season = w.season AND l.gw = w.gw AND w.k = l.last
    WHERE len(w.taken) = 11
), lineups AS (
    SELECT league, season, gw, idx, formation, taken,
           list_sum(list_transform(taken, lambda t: t.prob)) AS total_prob
    FROM done
)
