-- Distinct non-assistant rows, 'GKP' as 'GK', NaN as null, opponent named.
SELECT p.element, p.kickoff_time, p.name, CASE WHEN p.position = 'GKP' THEN 'GK' ELSE p.position END AS position,
       p.team, p.league, p.season, p.round, p.opponent_team, c.name AS opponent_team_name, p.was_home,
       p.team_h_score, p.team_a_score, p.total_points, p.minutes,
       CASE WHEN isnan(p.expected_goals) THEN NULL ELSE p.expected_goals END AS expected_goals,
       CASE WHEN isnan(p.expected_assists) THEN NULL ELSE p.expected_assists END AS expected_assists,
       CASE WHEN isnan(p.expected_goal_involvements) THEN NULL ELSE p.expected_goal_involvements END AS expected_goal_involvements,
       CASE WHEN isnan(p.expected_goals_conceded) THEN NULL ELSE p.expected_goals_conceded END AS expected_goals_conceded,
       p.defensive_contribution, p.value
FROM (SELECT DISTINCT * FROM player_rounds WHERE position IS DISTINCT FROM 'AM') p
LEFT JOIN (SELECT DISTINCT league, season, id, name FROM clubs) c
  ON c.league = p.league AND c.season = p.season AND c.id = p.opponent_team
