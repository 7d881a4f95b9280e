-- Top ten priced 6+ predictions of gameweek 10 of 2025-26 in every league.
WITH r AS (
    SELECT *, row_number() OVER (PARTITION BY league ORDER BY prob_6plus DESC NULLS LAST, name, id) AS rank
    FROM prediction_log WHERE season = '2025-26' AND gw = 10 AND price IS NOT NULL
)
SELECT league, CAST(rank AS INTEGER) AS rank, season, gw, name, team, position, opponent_team_name,
       was_home, price, prob_6plus AS prob
FROM r WHERE rank <= 10
