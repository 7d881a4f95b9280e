-- History rows of each player's newest usable fetch.
WITH fetches AS (SELECT DISTINCT element, league, fetched_at, status, body FROM player_feeds),
parsed AS (
    SELECT element, league, fetched_at,
           try(from_json(body, '{"history":[{"fixture":"BIGINT","opponent_team":"INTEGER","total_points":"INTEGER",
               "was_home":"BOOLEAN","kickoff_time":"VARCHAR","team_h_score":"INTEGER","team_a_score":"INTEGER",
               "round":"INTEGER","minutes":"INTEGER","expected_goals":"VARCHAR","expected_assists":"VARCHAR",
               "expected_goal_involvements":"VARCHAR","expected_goals_conceded":"VARCHAR",
               "defensive_contribution":"INTEGER"}]}')) AS j
    FROM fetches WHERE status = 200 AND json_valid(body)
), best AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY league, element ORDER BY fetched_at DESC) AS rn
                   FROM parsed WHERE j.history IS NOT NULL) WHERE rn = 1
), rows AS (SELECT element, league, fetched_at, unnest(j.history) AS h FROM best)
SELECT element, h.fixture AS fixture, league, fetched_at, h.round AS round,
       CAST(h.kickoff_time AS TIMESTAMPTZ) AS kickoff_time, h.opponent_team AS opponent_team, h.was_home AS was_home,
       h.total_points AS total_points, h.minutes AS minutes, h.team_h_score AS team_h_score,
       h.team_a_score AS team_a_score,
       TRY_CAST(trim(h.expected_goals) AS DOUBLE) AS expected_goals,
       TRY_CAST(trim(h.expected_assists) AS DOUBLE) AS expected_assists,
       TRY_CAST(trim(h.expected_goal_involvements) AS DOUBLE) AS expected_goal_involvements,
       TRY_CAST(trim(h.expected_goals_conceded) AS DOUBLE) AS expected_goals_conceded,
       h.defensive_contribution AS defensive_contribution
FROM rows
