-- Players of an earlier snapshot missing from the league's latest one.
WITH d AS (
    SELECT league, fetched_at,
           from_json(body, '{"teams":[{"id":"INTEGER","name":"VARCHAR"}],
                             "elements":[{"id":"BIGINT","first_name":"VARCHAR","second_name":"VARCHAR",
                                          "team":"INTEGER","element_type":"INTEGER"}]}') AS j
    FROM bootstrap_docs
), els AS (
    SELECT league, fetched_at, e.id AS element, e.first_name || ' ' || e.second_name AS name, e.team AS team_id
    FROM (SELECT league, fetched_at, unnest(j.elements) AS e FROM d) WHERE e.element_type BETWEEN 1 AND 4
), teams AS (
    SELECT DISTINCT league, fetched_at, t.id AS team_id, t.name AS team_name
    FROM (SELECT league, fetched_at, unnest(j.teams) AS t FROM d)
), latest AS (SELECT league, max(fetched_at) AS latest_at FROM bootstrap_docs GROUP BY league),
gone AS (
    SELECT e.* FROM els e JOIN latest l ON l.league = e.league
    WHERE e.fetched_at < l.latest_at
      AND NOT EXISTS (SELECT 1 FROM els x WHERE x.league = e.league AND x.element = e.element
                      AND x.fetched_at = l.latest_at)
), last AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY league, element ORDER BY fetched_at DESC) AS rn FROM gone)
    WHERE rn = 1
)
SELECT l.league, l.element, l.name, t.team_name AS team, l.fetched_at AS last_seen_at
FROM last l LEFT JOIN teams t ON t.league = l.league AND t.fetched_at = l.fetched_at AND t.team_id = l.team_id
