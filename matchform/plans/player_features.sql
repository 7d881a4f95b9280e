-- Rolling five-row prior means per player (league + name) over distinct,
-- non-assistant rows ordered by season, round, kickoff time and player id.
WITH p AS (
    SELECT element, kickoff_time, league, name, season, round,
           CASE WHEN position = 'GKP' THEN 'GK' ELSE position END AS position, team, total_points,
           minutes, defensive_contribution,
           CASE WHEN isnan(expected_goals) THEN NULL ELSE expected_goals END AS xg,
           CASE WHEN isnan(expected_assists) THEN NULL ELSE expected_assists END AS xa,
           CASE WHEN isnan(expected_goal_involvements) THEN NULL ELSE expected_goal_involvements END AS xgi,
           CASE WHEN isnan(expected_goals_conceded) THEN NULL ELSE expected_goals_conceded END AS xgc
    FROM (SELECT DISTINCT * FROM player_rounds WHERE position IS DISTINCT FROM 'AM')
), v AS (
    SELECT *,
           CASE WHEN defensive_contribution IS NULL THEN NULL
                WHEN position = 'DEF' AND defensive_contribution >= 10 THEN 1
                WHEN position = 'MID' AND defensive_contribution >= 12 THEN 1 ELSE 0 END AS defcon,
           xg * CASE position WHEN 'GK' THEN 6 WHEN 'DEF' THEN 6 WHEN 'MID' THEN 5 WHEN 'FWD' THEN 4 END
             + xa * 3 AS xgi_points
    FROM p
), w AS (
    SELECT *,
           avg(total_points) OVER win AS rolling_5_avg,
           coalesce(avg(defcon) OVER win, 0) AS rolling_5_defcon_rate,
           avg(xgi_points) OVER win AS rolling_5_xGI_points,
           avg(xgc) OVER win AS rolling_5_xGA,
           avg(xg) OVER win AS rolling_5_expected_goals,
           avg(xa) OVER win AS rolling_5_expected_assists,
           avg(xgi) OVER win AS rolling_5_expected_goal_involvements,
           avg(minutes) OVER win AS rolling_5_minutes
    FROM v
    WINDOW win AS (PARTITION BY league, name ORDER BY season, round, kickoff_time, element
                   ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
)
SELECT element, kickoff_time, league, name, season, round, position, team, total_points,
       rolling_5_avg, rolling_5_defcon_rate, rolling_5_xGI_points, rolling_5_xGA,
       exp(-rolling_5_xGA) AS estimated_cs_prob,
       exp(-rolling_5_xGA) * CASE position WHEN 'GK' THEN 4 WHEN 'DEF' THEN 4 WHEN 'MID' THEN 1 WHEN 'FWD' THEN 0 END
           AS estimated_cs_points,
       rolling_5_expected_goals, rolling_5_expected_assists, rolling_5_expected_goal_involvements,
       rolling_5_minutes
FROM w
