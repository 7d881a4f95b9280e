, named AS (
    SELECT c.id, c.league, c.commence_time, coalesce(ah.name, c.home_team) AS home_team,
           coalesce(aa.name, c.away_team) AS away_team,
           CASE WHEN avgh > 0 THEN 1 / avgh END AS ih, CASE WHEN avgd > 0 THEN 1 / avgd END AS idr,
           CASE WHEN avga > 0 THEN 1 / avga END AS ia,
           CASE WHEN avg_over_25 > 0 AND avg_under_25 > 0
                THEN (1 / avg_over_25) / (1 / avg_over_25 + 1 / avg_under_25) END AS po
    FROM cons c
    LEFT JOIN team_aliases ah ON ah.source = 'live' AND ah.league = c.league AND ah.alias = c.home_team
    LEFT JOIN team_aliases aa ON aa.source = 'live' AND aa.league = c.league AND aa.alias = c.away_team
), b AS (
    SELECT id, po, 0.1::DOUBLE AS lo, 8.0::DOUBLE AS hi, 0 AS i FROM named
    UNION ALL
    SELECT id, po,
           CASE WHEN 1 - exp(-(lo + hi) / 2) * (1 + (lo + hi) / 2 + ((lo + hi) / 2) ^ 2 / 2) < po THEN (lo + hi) / 2 ELSE lo END,
           CASE WHEN 1 - exp(-(lo + hi) / 2) * (1 + (lo + hi) / 2 + ((lo + hi) / 2) ^ 2 / 2) < po THEN hi ELSE (lo + hi) / 2 END,
           i + 1
    FROM b WHERE i < 60
), r AS (
    SELECT n.*, ih / (ih + idr + ia) AS ph, idr / (ih + idr + ia) AS pd, ia / (ih + idr + ia) AS pa,
           CASE WHEN b.po >= 1 - exp(-0.1) * (1 + 0.1 + 0.005) AND b.po <= 1 - exp(-8.0) * (1 + 8.0 + 32.0)
                THEN b.lo END AS lam
    FROM named n JOIN b ON b.id = n.id AND b.i = 60
), teams AS (
    SELECT id, true AS was_home, league, commence_time, home_team AS team, away_team AS opponent_team_name,
           ph AS w, pd AS d, pa AS l, lam FROM r
    UNION ALL
    SELECT id, false, league, commence_time, away_team, home_team, pa, pd, ph, lam FROM r
), market AS (
    SELECT id, was_home, league, commence_time, team, opponent_team_name,
           w AS team_win_prob, d AS team_draw_prob, l AS opponent_win_prob,
           lam * (w + d / 2) AS market_expected_goals_for, lam * (l + d / 2) AS market_expected_goals_against,
           exp(-(lam * (l + d / 2))) AS market_cs_prob
    FROM teams
)
