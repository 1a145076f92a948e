-- Cohorts by falling reach.
WITH cohorts AS (SELECT * EXCLUDE (cd, ad_time, reach), sum(reach)::BIGINT AS reach FROM cohort_rollup GROUP BY ALL)
SELECT *, row_number() OVER by_reach AS cohort_rank, cohort_rank / count(*) OVER () AS rank_share,
    reach / nullif(sum(reach) OVER (), 0) AS reach_share,
    sum(reach) OVER by_reach / nullif(sum(reach) OVER (), 0) AS cumulative_share
FROM cohorts
WINDOW by_reach AS (ORDER BY reach DESC, country, platform, city, state, language, gender, age, nccs, price)
