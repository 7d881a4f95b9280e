-- Names containing 'vell' (ASCII letters without case) in each league's latest
-- gameweek, ten most likely by 6+ probability.
WITH latest AS (
    SELECT league, max({'season': season, 'gw': gw}) AS l FROM prediction_log GROUP BY league
), c AS (
    SELECT p.* FROM prediction_log p JOIN latest USING (league)
    WHERE p.season = l.season AND p.gw = l.gw AND p.price IS NOT NULL
      AND translate(p.name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') LIKE '%vell%'
), r AS (
    SELECT *, row_number() OVER (PARTITION BY league ORDER BY prob_6plus DESC NULLS LAST, name, id) AS rank
    FROM c
)
SELECT league, CAST(rank AS INTEGER) AS rank, season, gw, name, team, position, opponent_team_name,
       was_home, price, prob_5plus, prob_6plus
FROM r WHERE rank <= 10
