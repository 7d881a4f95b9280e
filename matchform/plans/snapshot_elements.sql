-- Elements and clubs of each league's latest game-state snapshot.
WITH RECURSIVE latest AS (
    SELECT league, arg_max(body, fetched_at) AS body, max(fetched_at) AS fetched_at
    FROM bootstrap_docs GROUP BY league
), doc AS (
    SELECT league, fetched_at,
           from_json(body, '{"events":[{"id":"INTEGER","is_next":"BOOLEAN"}],
                             "teams":[{"id":"INTEGER","name":"VARCHAR"}],
                             "elements":[{"id":"BIGINT","first_name":"VARCHAR","second_name":"VARCHAR",
                                          "web_name":"VARCHAR","team":"INTEGER","element_type":"INTEGER",
                                          "now_cost":"INTEGER","total_points":"INTEGER"}]}') AS d
    FROM latest
), els AS (
    SELECT league, fetched_at, e.id AS element, e.first_name || ' ' || e.second_name AS name, e.web_name,
           CASE e.element_type WHEN 1 THEN 'GK' WHEN 2 THEN 'DEF' WHEN 3 THEN 'MID' WHEN 4 THEN 'FWD' END AS position,
           e.team AS team_id, e.now_cost, e.total_points, e.element_type
    FROM (SELECT league, fetched_at, unnest(d.elements) AS e FROM doc)
), clubs_now AS (
    SELECT DISTINCT league, t.id AS team_id, t.name AS team_name
    FROM (SELECT league, unnest(d.teams) AS t FROM doc)
)
