-- Daily delivery of the twenty largest cohorts.
WITH top AS (
    SELECT cohort, row_number() OVER (ORDER BY sum(ad_time) DESC, cohort)::INT AS cohort_rank
    FROM midroll_cohort_facts WHERE cohort != '' GROUP BY cohort QUALIFY cohort_rank <= 20
), days AS (
    SELECT cd, sum(ad_time) AS total FROM midroll_cohort_facts GROUP BY cd
)
SELECT cohort, cd, cohort_rank, sum(f.ad_time) AS ad_time, sum(reach)::BIGINT AS reach,
    sum(f.ad_time / total) AS day_share
FROM midroll_cohort_facts f JOIN top USING (cohort) JOIN days USING (cd)
GROUP BY ALL
