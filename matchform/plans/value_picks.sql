-- Latest-gameweek priced picks by 6+ probability per million of price.
WITH latest AS (
    SELECT league, max({'season': season, 'gw': gw}) AS l FROM prediction_log GROUP BY league
), c AS (
    SELECT p.*, prob_6plus / price AS value FROM prediction_log p JOIN latest USING (league)
    WHERE p.season = l.season AND p.gw = l.gw AND p.price > 0 AND p.prob_6plus IS NOT NULL
), r AS (
    SELECT *, row_number() OVER (PARTITION BY league ORDER BY value DESC, name, id) AS rank FROM c
)
SELECT league, CAST(rank AS INTEGER) AS rank, season, gw, name, team, position, price, prob_6plus AS prob, value
FROM r WHERE rank <= 10
