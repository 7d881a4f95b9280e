-- Consensus prices of each match's latest live poll, from every quoted outcome.
WITH RECURSIVE docs AS (SELECT DISTINCT * FROM live_odds),
latest_poll AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY snapshot_at DESC) AS rn FROM docs) WHERE rn = 1
), outs AS (
    SELECT l.id, m.key AS market, o.name, o.price, o.point
    FROM latest_poll l, unnest(l.bookmakers) AS t(b), unnest(b.markets) AS u(m), unnest(m.outcomes) AS v(o)
), cons AS (
    SELECT l.id, l.league, l.snapshot_at, CAST(l.commence_time AS TIMESTAMPTZ) AS commence_time, l.home_team, l.away_team,
           avg(o.price) FILTER (WHERE o.market = 'h2h' AND o.name = l.home_team) AS avgh,
           avg(o.price) FILTER (WHERE o.market = 'h2h' AND o.name IS DISTINCT FROM l.home_team
                                  AND o.name IS DISTINCT FROM l.away_team) AS avgd,
           avg(o.price) FILTER (WHERE o.market = 'h2h' AND o.name = l.away_team) AS avga,
           avg(o.price) FILTER (WHERE o.market = 'totals' AND o.point = 2.5 AND o.name = 'Over') AS avg_over_25,
           avg(o.price) FILTER (WHERE o.market = 'totals' AND o.point = 2.5 AND o.name IS DISTINCT FROM 'Over') AS avg_under_25,
           CAST(coalesce(len(l.bookmakers), 0) AS INTEGER) AS n_bookmakers
    FROM latest_poll l LEFT JOIN outs o ON o.id = l.id
    GROUP BY l.id, l.league, l.snapshot_at, l.commence_time, l.home_team, l.away_team, l.bookmakers
)
