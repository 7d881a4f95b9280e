-- Historical market features per distinct non-assistant panel row.
WITH RECURSIVE o AS (
    SELECT m.league,
           '20' || substr(regexp_extract(m.division, '-([0-9]{4})$', 1), 1, 2) || '-'
                || substr(regexp_extract(m.division, '-([0-9]{4})$', 1), 3, 2) AS season,
           CASE WHEN length(split_part(m.match_day, '/', 3)) = 2
                THEN CAST(try_strptime(m.match_day, '%d/%m/%y') AS DATE)
                ELSE CAST(try_strptime(m.match_day, '%d/%m/%Y') AS DATE) END AS match_date,
           coalesce(ah.name, m.home_team) AS home_team, coalesce(aa.name, m.away_team) AS away_team,
           CASE WHEN avg_home > 0 THEN 1 / avg_home END AS ih, CASE WHEN avg_draw > 0 THEN 1 / avg_draw END AS id,
           CASE WHEN avg_away > 0 THEN 1 / avg_away END AS ia,
           CASE WHEN avg_over_25 > 0 AND avg_under_25 > 0
                THEN (1 / avg_over_25) / (1 / avg_over_25 + 1 / avg_under_25) END AS po
    FROM (SELECT DISTINCT * FROM match_odds) m
    LEFT JOIN team_aliases ah ON ah.source = 'historical' AND ah.league = m.league AND ah.alias = m.home_team
    LEFT JOIN team_aliases aa ON aa.source = 'historical' AND aa.league = m.league AND aa.alias = m.away_team
), b AS (
    SELECT *, 0.1::DOUBLE AS lo, 8.0::DOUBLE AS hi, 0 AS i FROM o
    UNION ALL
    SELECT league, season, match_date, home_team, away_team, ih, id, ia, po,
           CASE WHEN 1 - exp(-(lo + hi) / 2) * (1 + (lo + hi) / 2 + ((lo + hi) / 2) ^ 2 / 2) < po THEN (lo + hi) / 2 ELSE lo END,
           CASE WHEN 1 - exp(-(lo + hi) / 2) * (1 + (lo + hi) / 2 + ((lo + hi) / 2) ^ 2 / 2) < po THEN hi ELSE (lo + hi) / 2 END,
           i + 1
    FROM b WHERE i < 60
), r AS (
    SELECT league, season, match_date, home_team, away_team,
           ih / (ih + id + ia) AS ph, id / (ih + id + ia) AS pd, ia / (ih + id + ia) AS pa,
           CASE WHEN po >= 1 - exp(-0.1) * (1 + 0.1 + 0.01 / 2) AND po <= 1 - exp(-8.0) * (1 + 8.0 + 32.0)
                THEN lo END AS lam
    FROM b WHERE i = 60
), s AS (
    SELECT league, season, match_date, home_team AS team, away_team AS opp, true AS was_home,
           ph AS w, pd AS d, pa AS l, lam FROM r
    UNION ALL
    SELECT league, season, match_date, away_team, home_team, false, pa, pd, ph, lam FROM r
), p AS (
    SELECT p.*, c.name AS opponent_team_name
    FROM (SELECT DISTINCT * FROM player_rounds WHERE position IS DISTINCT FROM 'AM') p
    LEFT JOIN (SELECT DISTINCT league, season, id, name FROM clubs) c
      ON c.league = p.league AND c.season = p.season AND c.id = p.opponent_team
)
SELECT p.element, p.kickoff_time, p.league, p.season, p.team, p.opponent_team_name, p.was_home,
       s.w AS team_win_prob, s.d AS team_draw_prob, s.l AS opponent_win_prob,
       s.lam * (s.w + s.d / 2) AS market_expected_goals_for,
       s.lam * (s.l + s.d / 2) AS market_expected_goals_against,
       exp(-(s.lam * (s.l + s.d / 2))) AS market_cs_prob
FROM p LEFT JOIN s
  ON s.league = p.league AND s.season = p.season AND s.match_date = CAST(p.kickoff_time AS DATE)
 AND s.team = p.team AND s.opp = p.opponent_team_name AND s.was_home = p.was_home
