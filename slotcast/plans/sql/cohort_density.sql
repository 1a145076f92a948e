-- Density classes at the fine and the coarse level.
WITH levels AS (
    SELECT level, c, density, sum(reach)::BIGINT AS reach
    FROM classed_cohorts UNPIVOT (c FOR level IN (fine, coarse)) WHERE period = 'current' GROUP BY ALL
)
SELECT level, c[1] AS age, c[2] AS price, c[3] AS gender, c[4] AS state, c[5] AS city, c[6] AS platform, c[7] AS nccs,
    reach, reach / nullif(sum(reach) OVER (PARTITION BY level), 0) AS proportion, density
FROM levels
