-- Club rows (earliest match per venue and round, equal scores merged) with
-- rolling five-row prior means of goals for and against per club.
WITH v AS (
    SELECT league, season, round, team, was_home,
           arg_min({'k': kickoff_time, 'h': team_h_score, 'a': team_a_score}, kickoff_time) AS m
    FROM player_rounds WHERE position IS DISTINCT FROM 'AM'
    GROUP BY league, season, round, team, was_home
), o AS (
    SELECT league, season, round, team, m.k AS kickoff_time,
           CASE WHEN was_home THEN m.h ELSE m.a END AS goals_for,
           CASE WHEN was_home THEN m.a ELSE m.h END AS goals_against
    FROM v
), c AS (
    SELECT league, season, round, team, goals_for, goals_against, min(kickoff_time) AS kickoff_time
    FROM o GROUP BY ALL
)
SELECT league, season, round, team, kickoff_time, goals_for, goals_against,
       avg(goals_for) OVER win AS rolling_5_goals_for,
       avg(goals_against) OVER win AS rolling_5_goals_against
FROM c
WINDOW win AS (PARTITION BY league, team ORDER BY season, round, kickoff_time
               ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
