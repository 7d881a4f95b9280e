-- Panel rows without a historical odds row per league and season.
WITH panel AS (
    SELECT DISTINCT * FROM player_rounds WHERE position IS DISTINCT FROM 'AM'
), named AS (
    SELECT p.*, c.name AS opponent_team_name
    FROM panel p LEFT JOIN (SELECT DISTINCT league, season, id, name FROM clubs) c
      ON c.league = p.league AND c.season = p.season AND c.id = p.opponent_team
), odds AS (
    SELECT DISTINCT o.league,
           '20' || substr(regexp_extract(o.division, '-([0-9]{4})$', 1), 1, 2) || '-'
                || substr(regexp_extract(o.division, '-([0-9]{4})$', 1), 3, 2) AS season,
           CASE WHEN length(split_part(o.match_day, '/', 3)) = 2
                THEN CAST(try_strptime(o.match_day, '%d/%m/%y') AS DATE)
                ELSE CAST(try_strptime(o.match_day, '%d/%m/%Y') AS DATE) END AS match_date,
           coalesce(ah.name, o.home_team) AS home_team,
           coalesce(aa.name, o.away_team) AS away_team
    FROM match_odds o
    LEFT JOIN team_aliases ah ON ah.source = 'historical' AND ah.league = o.league AND ah.alias = o.home_team
    LEFT JOIN team_aliases aa ON aa.source = 'historical' AND aa.league = o.league AND aa.alias = o.away_team
), flagged AS (
    SELECT n.league, n.season, n.team,
           NOT EXISTS (
               SELECT 1 FROM odds d
               WHERE d.league = n.league AND d.season = n.season
                 AND d.match_date = CAST(n.kickoff_time AS DATE)
                 AND d.home_team = CASE WHEN n.was_home THEN n.team ELSE n.opponent_team_name END
                 AND d.away_team = CASE WHEN n.was_home THEN n.opponent_team_name ELSE n.team END
           ) AS missing
    FROM named n
)
SELECT league, season, count(*) AS n_rows, CAST(count(*) FILTER (WHERE missing) AS BIGINT) AS n_without_odds,
       coalesce(list_sort(list_distinct(list(team) FILTER (WHERE missing))), []) AS teams_without_odds
FROM flagged GROUP BY league, season
