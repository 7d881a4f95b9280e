-- Next-gameweek fixture sides per league, named from the latest snapshot.
, gw AS (
    SELECT league, min(ev.id) AS gw FROM (SELECT league, unnest(d.events) AS ev FROM doc)
    WHERE ev.is_next GROUP BY league
), sides AS (
    SELECT f.league, g.gw, f.id AS fixture_id, s.was_home, CAST(f.kickoff_time AS TIMESTAMPTZ) AS kickoff_time,
           CASE WHEN s.was_home THEN h.team_name ELSE a.team_name END AS team,
           CASE WHEN s.was_home THEN a.team_name ELSE h.team_name END AS opponent_team_name
    FROM fixture_list f JOIN gw g ON g.league = f.league AND f.event = g.gw
    JOIN clubs_now h ON h.league = f.league AND h.team_id = f.team_h
    JOIN clubs_now a ON a.league = f.league AND a.team_id = f.team_a
    CROSS JOIN (SELECT unnest([true, false]) AS was_home) s
)
