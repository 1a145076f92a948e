-- Delivery per day and nine attributes.
SELECT cd, coalesce(country, '') AS country, coalesce(platform, '') AS platform, coalesce(city, '') AS city,
    coalesce(state, '') AS state, if(language LIKE 'english%', 'english', coalesce(language, '')) AS language,
    gender, age, nccs, price, sum(ad_time) AS ad_time, sum(reach)::BIGINT AS reach
FROM decoded_cohort_facts
GROUP BY ALL
