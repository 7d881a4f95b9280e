SELECT league, team, season, round, kickoff_time,
       rolling_5_goals_for AS opponent_rolling_5_goals_for,
       rolling_5_goals_against AS opponent_rolling_5_goals_against
FROM (SELECT *, row_number() OVER (PARTITION BY league, team ORDER BY season DESC, round DESC, kickoff_time DESC) AS rn
      FROM f)
WHERE rn = 1
