SELECT p.element, p.kickoff_time, f.kickoff_time AS opponent_kickoff_time, p.league, p.season, p.round,
       p.name, p.team, c.name AS opponent_team_name,
       f.rolling_5_goals_for AS opponent_rolling_5_goals_for,
       f.rolling_5_goals_against AS opponent_rolling_5_goals_against
FROM (SELECT DISTINCT * FROM player_rounds WHERE position IS DISTINCT FROM 'AM') p
LEFT JOIN (SELECT DISTINCT league, season, id, name FROM clubs) c
  ON c.league = p.league AND c.season = p.season AND c.id = p.opponent_team
LEFT JOIN f ON f.league = p.league AND f.season = p.season AND f.round = p.round AND f.team = c.name
