-- Fine cohorts with their class, for the last fifteen days and for the baseline day.
WITH periods AS (
    (SELECT DISTINCT 'current' AS period, cd FROM midroll_cohort_facts
        WHERE cd < DATE '2024-07-01' ORDER BY cd DESC LIMIT 15)
    UNION ALL SELECT 'baseline', DATE '2023-11-12'
), summed AS (
    SELECT period, fine, coarse, sum(reach)::BIGINT AS reach FROM daily_targeting_cohorts JOIN periods USING (cd)
    GROUP BY ALL
), placed AS (
    SELECT period, coarse,
        row_number() OVER (PARTITION BY period ORDER BY sum(reach) DESC, coarse) / count(*) OVER (PARTITION BY period)
            AS place
    FROM summed GROUP BY period, coarse
)
SELECT summed.*, CASE WHEN place <= 0.02 THEN 'super_dense' WHEN place <= 0.52 THEN 'dense' ELSE 'sparse' END AS density
FROM summed JOIN placed USING (period, coarse)
