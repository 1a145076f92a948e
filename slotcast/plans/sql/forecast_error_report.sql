-- Errors of other tournaments' means per tournament.
WITH measured AS (
    SELECT tournament, match_type, vod_type, measure, amount
    FROM training_matches UNPIVOT (amount FOR measure IN (total_inventory, total_reach)) WHERE amount > 0
), scored AS (
    SELECT *, (SELECT avg(o.amount) FROM measured o
               WHERE o.measure = m.measure AND o.tournament != m.tournament
                 AND o.match_type IS NOT DISTINCT FROM m.match_type AND o.vod_type IS NOT DISTINCT FROM m.vod_type)
                 AS guess
    FROM measured m
)
SELECT tournament, measure, count(*) AS matches, sum(amount)::BIGINT AS actual, sum(guess) AS forecast,
    (forecast - actual) / actual AS total_error, avg(abs(guess - amount) / amount) AS mean_match_error,
    sum(abs(guess - amount)) / actual AS weighted_match_error
FROM scored
WHERE guess IS NOT NULL
GROUP BY tournament, measure
