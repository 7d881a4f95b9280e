-- Typed historical odds: season from the division's last four digits, day-first
-- match date, prices that are null or not above zero read as null.
WITH o AS (SELECT DISTINCT * FROM match_odds)
SELECT league,
       '20' || substr(regexp_extract(division, '-([0-9]{4})$', 1), 1, 2) || '-'
            || substr(regexp_extract(division, '-([0-9]{4})$', 1), 3, 2) AS season,
       CASE WHEN length(split_part(match_day, '/', 3)) = 2
            THEN CAST(try_strptime(match_day, '%d/%m/%y') AS DATE)
            ELSE CAST(try_strptime(match_day, '%d/%m/%Y') AS DATE) END AS match_date,
       match_time AS kickoff_hhmm, home_team, away_team,
       CASE WHEN avg_home > 0 THEN avg_home END AS avgh,
       CASE WHEN avg_draw > 0 THEN avg_draw END AS avgd,
       CASE WHEN avg_away > 0 THEN avg_away END AS avga,
       CASE WHEN avg_over_25 > 0 THEN avg_over_25 END AS avg_over_25,
       CASE WHEN avg_under_25 > 0 THEN avg_under_25 END AS avg_under_25
FROM o
