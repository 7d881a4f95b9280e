-- Latest five rows of players whose name ends in 'vell', any case.
SELECT league, element, name, team, season, round, kickoff_time, total_points, minutes
FROM player_rounds WHERE name IS NOT NULL AND regexp_matches(name, 'vell$', 'i')
ORDER BY season DESC, round DESC, kickoff_time DESC, element DESC, league DESC
LIMIT 5
