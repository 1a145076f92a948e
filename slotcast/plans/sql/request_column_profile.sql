-- Gaps, cardinality and cohort growth per attribute.
WITH cells AS (
    SELECT base, attribute, lower(cell) AS value
    FROM (SELECT *, [lower(demo_gender), lower(demo_age_range), lower(device_platform)] AS base FROM ad_requests)
    UNPIVOT INCLUDE NULLS (cell FOR attribute IN (city, state, location_cluster, pincode, demo_gender, demo_age_range,
        ibt, content_language, device_brand, device_model, device_carrier, device_platform, user_account_type))
), tops AS (
    SELECT attribute, value AS top_value, count(*) AS top_rows FROM cells WHERE value IS NOT NULL
    GROUP BY attribute, value
    QUALIFY row_number() OVER (PARTITION BY attribute ORDER BY count(*) DESC, value) = 1
)
SELECT attribute, count(*) FILTER (value IS NULL) AS null_rows, count(*) FILTER (value = '') AS empty_rows,
    count(DISTINCT value) AS distinct_values, top_value, top_rows / count(*) AS top_share,
    count(DISTINCT (base, value)) AS cohorts, cohorts / count(DISTINCT base) AS growth
FROM cells LEFT JOIN tops USING (attribute)
GROUP BY attribute, top_value, top_rows
