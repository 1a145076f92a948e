-- Current against baseline classes.
WITH pairs AS (
    SELECT coalesce(c.density, 'absent') AS density, coalesce(b.density, 'absent') AS baseline_density,
        count(*) AS cohorts,
        sum(coalesce(c.reach, 0))::BIGINT AS reach, sum(coalesce(b.reach, 0))::BIGINT AS baseline_reach
    FROM (FROM classed_cohorts WHERE period = 'current') c
    FULL JOIN (FROM classed_cohorts WHERE period = 'baseline') b USING (fine)
    GROUP BY ALL
)
SELECT *, reach / nullif(sum(reach) OVER (), 0) AS reach_share,
    baseline_reach / nullif(sum(baseline_reach) OVER (), 0) AS baseline_share, density != baseline_density AS mismatch
FROM pairs
