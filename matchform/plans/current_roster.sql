SELECT e.league, e.element, e.name, e.position, c.team_name AS team, e.now_cost / 10.0 AS price, e.fetched_at
FROM els e JOIN clubs_now c ON c.league = e.league AND c.team_id = e.team_id
WHERE e.element_type BETWEEN 1 AND 4
