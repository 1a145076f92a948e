-- Each day's true classes against those of all earlier days.
WITH daily AS (
    SELECT cd, coarse, sum(reach) AS reach FROM daily_targeting_cohorts GROUP BY ALL
), sizes AS (
    SELECT 'truth' AS side, cd, coarse, reach::DOUBLE AS size FROM daily WHERE cd > (SELECT min(cd) FROM daily)
    UNION ALL
    SELECT 'forecast', day.cd, coarse, avg(reach)
    FROM (SELECT DISTINCT cd FROM daily) day JOIN daily ON daily.cd < day.cd GROUP BY day.cd, coarse
), classes AS (
    SELECT *, row_number() OVER (one ORDER BY size DESC, coarse) / count(*) OVER one AS place,
        CASE WHEN place <= 0.02 THEN 'super_dense' WHEN place <= 0.52 THEN 'dense' ELSE 'sparse' END AS density
    FROM sizes WINDOW one AS (PARTITION BY side, cd)
), cells AS (
    SELECT t.cd, t.density AS truth, coalesce(f.density, 'absent') AS forecast, count(*) AS cohorts,
        sum(t.size)::BIGINT AS reach
    FROM classes t LEFT JOIN classes f ON f.side = 'forecast' AND f.cd = t.cd AND f.coarse = t.coarse
    WHERE t.side = 'truth' GROUP BY ALL
)
SELECT *, reach / nullif(sum(reach) OVER (PARTITION BY cd), 0) AS reach_share,
    cohorts / sum(cohorts) OVER (PARTITION BY cd, truth) AS cohort_share
FROM cells
