-- One row per (document, bookmaker, market, outcome); empty or null lists keep one row of nulls.
WITH d AS (SELECT DISTINCT * FROM live_odds),
b AS (
    SELECT d.*, unnest(CASE WHEN bookmakers IS NULL OR len(bookmakers) = 0 THEN [NULL] ELSE bookmakers END) AS bk
    FROM d
), m AS (
    SELECT b.*, unnest(CASE WHEN bk.markets IS NULL OR len(bk.markets) = 0 THEN [NULL] ELSE bk.markets END) AS mk
    FROM b
), o AS (
    SELECT m.*, unnest(CASE WHEN mk.outcomes IS NULL OR len(mk.outcomes) = 0 THEN [NULL] ELSE mk.outcomes END) AS oc
    FROM m
)
SELECT id, snapshot_at, league, CAST(commence_time AS TIMESTAMPTZ) AS commence_time, home_team, away_team,
       bk.key AS bookmaker, mk.key AS market, oc.name AS outcome_name, oc.price AS price, oc.point AS point
FROM o
