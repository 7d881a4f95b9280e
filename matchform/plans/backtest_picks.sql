-- The default model's top ten 6+ picks of each league's last backtest round.
WITH m AS (SELECT * FROM backtest_scores WHERE model = 'default'),
t AS (SELECT league, max(round) AS r FROM m GROUP BY league),
c AS (
    SELECT m.*, row_number() OVER (PARTITION BY m.league
                                   ORDER BY prob_6plus DESC, name, kickoff_time, element) AS rank
    FROM m JOIN t ON m.league = t.league AND m.round = t.r WHERE prob_6plus IS NOT NULL
)
SELECT league, CAST(rank AS INTEGER) AS rank, season, round, element, name, position, prob_6plus AS prob,
       total_points, minutes
FROM c WHERE rank <= 10
