SELECT league, CAST(rank AS INTEGER) AS rank, element, name, team, position, total_points FROM (
    SELECT e.league, e.element, e.name, c.team_name AS team, e.position, e.total_points,
           row_number() OVER (PARTITION BY e.league ORDER BY e.total_points DESC, e.name, e.element) AS rank
    FROM els e LEFT JOIN clubs_now c ON c.league = e.league AND c.team_id = e.team_id
    WHERE e.element_type BETWEEN 1 AND 4)
WHERE rank <= 10
