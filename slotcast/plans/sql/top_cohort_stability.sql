-- Cohorts that stayed in, entered and left the top fifth.
WITH cohorts AS (
    SELECT [country, platform, city, state, language, gender, age, nccs, price] AS cohort,
        sum(reach) FILTER (cd < DATE '2024-01-01') AS old, sum(reach) FILTER (cd >= DATE '2024-01-01') AS new
    FROM cohort_rollup GROUP BY ALL
), placed AS (
    SELECT old, new,
        old IS NOT NULL AND row_number() OVER (ORDER BY old DESC, cohort) <= count(new) OVER () // 5 AS in_old,
        new IS NOT NULL AND row_number() OVER (ORDER BY new DESC, cohort) <= count(new) OVER () // 5 AS in_new
    FROM cohorts
)
SELECT status, count(placed.in_old) AS cohorts,
    coalesce(sum(old), 0) / (SELECT nullif(sum(old), 0) FROM cohorts) AS old_share,
    coalesce(sum(new), 0) / (SELECT nullif(sum(new), 0) FROM cohorts) AS new_share
FROM (VALUES ('stayed', true, true), ('entered', false, true), ('left', true, false)) s(status, in_old, in_new)
LEFT JOIN placed USING (in_old, in_new)
GROUP BY status
