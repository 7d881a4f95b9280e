-- The fifteen raw player-match columns with the most nulls (NaN counts too).
WITH c AS (
    SELECT * FROM (
        UNPIVOT (
            SELECT count(*) FILTER (WHERE name IS NULL) AS name,
                   count(*) FILTER (WHERE position IS NULL) AS position,
                   count(*) FILTER (WHERE team IS NULL) AS team,
                   count(*) FILTER (WHERE element IS NULL) AS element,
                   count(*) FILTER (WHERE league IS NULL) AS league,
                   count(*) FILTER (WHERE season IS NULL) AS season,
                   count(*) FILTER (WHERE round IS NULL) AS round,
                   count(*) FILTER (WHERE kickoff_time IS NULL) AS kickoff_time,
                   count(*) FILTER (WHERE opponent_team IS NULL) AS opponent_team,
                   count(*) FILTER (WHERE was_home IS NULL) AS was_home,
                   count(*) FILTER (WHERE team_h_score IS NULL) AS team_h_score,
                   count(*) FILTER (WHERE team_a_score IS NULL) AS team_a_score,
                   count(*) FILTER (WHERE total_points IS NULL) AS total_points,
                   count(*) FILTER (WHERE minutes IS NULL) AS minutes,
                   count(*) FILTER (WHERE expected_goals IS NULL OR isnan(expected_goals)) AS expected_goals,
                   count(*) FILTER (WHERE expected_assists IS NULL OR isnan(expected_assists)) AS expected_assists,
                   count(*) FILTER (WHERE expected_goal_involvements IS NULL OR isnan(expected_goal_involvements)) AS expected_goal_involvements,
                   count(*) FILTER (WHERE expected_goals_conceded IS NULL OR isnan(expected_goals_conceded)) AS expected_goals_conceded,
                   count(*) FILTER (WHERE defensive_contribution IS NULL) AS defensive_contribution,
                   count(*) FILTER (WHERE value IS NULL) AS value
            FROM player_rounds)
        ON COLUMNS(*) INTO NAME column_name VALUE nulls)
)
SELECT column_name, nulls, CAST(rank AS INTEGER) AS rank FROM (
    SELECT *, row_number() OVER (ORDER BY nulls DESC, column_name) AS rank FROM c)
WHERE rank <= 15
