-- Current-season rows from each player's latest usable history fetch, for
-- players in the league's latest roster.
, fetches AS (
    SELECT DISTINCT element, league, fetched_at, status, body FROM player_feeds
), parsed AS (
    SELECT element, league, fetched_at,
           try(from_json(body, '{"history":[{"fixture":"BIGINT","opponent_team":"INTEGER","total_points":"INTEGER",
               "was_home":"BOOLEAN","kickoff_time":"VARCHAR","team_h_score":"INTEGER","team_a_score":"INTEGER",
               "round":"INTEGER","minutes":"INTEGER","expected_goals":"VARCHAR","expected_assists":"VARCHAR",
               "expected_goal_involvements":"VARCHAR","expected_goals_conceded":"VARCHAR",
               "defensive_contribution":"INTEGER"}]}')) AS j
    FROM fetches WHERE status = 200 AND json_valid(body)
), usable AS (
    SELECT * FROM parsed WHERE j.history IS NOT NULL
), best AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY league, element ORDER BY fetched_at DESC) AS rn
                   FROM usable) WHERE rn = 1
), rows AS (
    SELECT element, league, unnest(j.history) AS h FROM best
)
SELECT r.element, CAST(h.kickoff_time AS TIMESTAMPTZ) AS kickoff_time, r.league, e.name, e.position,
       c.team_name AS team, '2025-26' AS season, h.round, h.opponent_team, h.was_home, h.team_h_score,
       h.team_a_score, h.total_points, h.minutes,
       TRY_CAST(trim(h.expected_goals) AS DOUBLE) AS expected_goals,
       TRY_CAST(trim(h.expected_assists) AS DOUBLE) AS expected_assists,
       TRY_CAST(trim(h.expected_goal_involvements) AS DOUBLE) AS expected_goal_involvements,
       TRY_CAST(trim(h.expected_goals_conceded) AS DOUBLE) AS expected_goals_conceded,
       h.defensive_contribution
FROM rows r JOIN els e ON e.league = r.league AND e.element = r.element AND e.element_type BETWEEN 1 AND 4
JOIN clubs_now c ON c.league = e.league AND c.team_id = e.team_id
