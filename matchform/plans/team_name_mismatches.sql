-- Club spellings present on one side only, per league and season.
WITH o AS (
    SELECT m.league,
           '20' || substr(regexp_extract(m.division, '-([0-9]{4})$', 1), 1, 2) || '-'
                || substr(regexp_extract(m.division, '-([0-9]{4})$', 1), 3, 2) AS season,
           coalesce(a.name, t.team) AS team
    FROM match_odds m, LATERAL (SELECT unnest([m.home_team, m.away_team]) AS team) t
    LEFT JOIN team_aliases a ON a.source = 'historical' AND a.league = m.league AND a.alias = t.team
), os AS (SELECT DISTINCT league, season, team FROM o),
ps AS (SELECT DISTINCT league, season, team FROM player_rounds)
SELECT league, season, team, 'odds_only' AS side FROM (SELECT * FROM os EXCEPT SELECT * FROM ps)
UNION ALL
SELECT league, season, team, 'panel_only' AS side FROM (SELECT * FROM ps EXCEPT SELECT * FROM os)
