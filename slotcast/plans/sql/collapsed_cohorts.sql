-- Delivery per sellable group.
SELECT p.meaning AS platform, coalesce(c.term, 'other') AS city, coalesce(c.meaning, 'other') AS state,
    if(r.language IN ('hindi', 'english'), r.language, 'other') AS language,
    if(r.gender = '', 'other', r.gender) AS gender, if(r.nccs = '', 'other', r.nccs) AS nccs,
    sum(ad_time) AS ad_time, sum(reach)::BIGINT AS reach,
    count(DISTINCT (r.country, r.platform, r.city, r.state, r.language, r.gender, r.age, r.nccs, r.price))
        AS source_cohorts
FROM cohort_rollup r
JOIN lookups p ON p.kind = 'platform_group' AND p.term = r.platform
LEFT JOIN lookups c ON c.kind = 'city_state' AND c.term = r.city
GROUP BY ALL
