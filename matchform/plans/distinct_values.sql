-- Distinct position, team and opponent values as text.
SELECT DISTINCT 'position' AS column_name, position AS value FROM player_rounds
UNION SELECT DISTINCT 'team', team FROM player_rounds
UNION SELECT DISTINCT 'opponent_team', CAST(opponent_team AS VARCHAR) FROM player_rounds
