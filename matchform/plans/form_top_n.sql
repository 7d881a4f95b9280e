-- Ten most in-form players per gameweek: form is the mean points of the
-- player's previous five rows (player = league + name), ties by name,
-- kickoff time and player id.
WITH panel AS (
    SELECT DISTINCT * FROM player_rounds WHERE position IS DISTINCT FROM 'AM'
), formed AS (
    SELECT league, season, round, element, name, kickoff_time,
           avg(total_points) OVER (
               PARTITION BY league, name
               ORDER BY season, round, kickoff_time, element
               ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS form
    FROM panel
), ranked AS (
    SELECT *, row_number() OVER (
               PARTITION BY league, season, round
               ORDER BY form DESC, name, kickoff_time, element) AS rank
    FROM formed WHERE form IS NOT NULL
)
SELECT league, season, round, CAST(rank AS INTEGER) AS rank, element, name, kickoff_time, form
FROM ranked WHERE rank <= 10
