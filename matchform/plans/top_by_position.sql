-- Top ten priced 6+ predictions per position of each league's latest gameweek.
WITH latest AS (
    SELECT league, max({'season': season, 'gw': gw}) AS l FROM prediction_log GROUP BY league
), c AS (
    SELECT p.* FROM prediction_log p JOIN latest USING (league)
    WHERE p.season = l.season AND p.gw = l.gw AND p.price IS NOT NULL
      AND p.position IN ('GK', 'DEF', 'MID', 'FWD')
), r AS (
    SELECT *, row_number() OVER (PARTITION BY league, position
                                 ORDER BY prob_6plus DESC NULLS LAST, name, id) AS rank
    FROM c
)
SELECT league, position, CAST(rank AS INTEGER) AS rank, season, gw, name, team, opponent_team_name,
       was_home, price, prob_6plus AS prob
FROM r WHERE rank <= 10
