-- The last thirty days with blanks spread over known values.
WITH recent AS (
    FROM cohort_rollup WHERE cd < DATE '2024-07-01' QUALIFY dense_rank() OVER (ORDER BY cd DESC) <= 30
), weights AS (
    SELECT attribute, value,
        sum(ad_time) / greatest(sum(sum(ad_time)) OVER (PARTITION BY attribute), 1e-5) AS t,
        sum(reach) / greatest(sum(sum(reach)) OVER (PARTITION BY attribute), 1e-5) AS r
    FROM recent UNPIVOT (value FOR attribute IN (gender, age, country, language, platform, nccs))
    WHERE value != ''
    GROUP BY attribute, value
)
SELECT cd, coalesce(c.value, country) AS country, coalesce(p.value, platform) AS platform, city, state,
    coalesce(l.value, language) AS language, coalesce(g.value, gender) AS gender, coalesce(a.value, age) AS age,
    coalesce(n.value, nccs) AS nccs, price,
    sum(list_product([ad_time, g.t, a.t, c.t, l.t, p.t, n.t])) AS ad_time,
    sum(list_product([reach, g.r, a.r, c.r, l.r, p.r, n.r])) AS reach
FROM recent
LEFT JOIN weights g ON g.attribute = if(gender = '', 'gender', NULL)
LEFT JOIN weights a ON a.attribute = if(age = '', 'age', NULL)
LEFT JOIN weights c ON c.attribute = if(country = '', 'country', NULL)
LEFT JOIN weights l ON l.attribute = if(language = '', 'language', NULL)
LEFT JOIN weights p ON p.attribute = if(platform = '', 'platform', NULL)
LEFT JOIN weights n ON n.attribute = if(nccs = '', 'nccs', NULL)
GROUP BY ALL
