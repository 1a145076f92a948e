-- Smoothed shares, by running the recurrence over every cohort's zero-filled days.
WITH daily AS (
    SELECT *, coalesce(amount / nullif(sum(amount) OVER (PARTITION BY cd, measure), 0), 0) AS share
    FROM redistribute_unknown_cohorts UNPIVOT (amount FOR measure IN (ad_time, reach))
), histories AS (
    SELECT * EXCLUDE (cd, amount, share), map(list(cd), list(share)) AS shares FROM daily GROUP BY ALL
), smoothed AS (
    SELECT * EXCLUDE (shares, days),
        list_reduce([coalesce(shares[day], 0) FOR day IN days[:-2]], lambda level, share: 0.8 * level + 0.2 * share)
            AS share
    FROM histories, (SELECT list_sort(list(DISTINCT cd)) AS days FROM daily)
    WHERE len(days) >= 2
), crossed AS (
    SELECT s.* EXCLUDE (share), custom_cohort, share * if(measure = 'reach', reach_part, time_part) AS share
    FROM smoothed s CROSS JOIN custom_audience_parts
), donors AS (
    SELECT measure, language FROM crossed GROUP BY measure, language
    QUALIFY row_number() OVER (PARTITION BY measure ORDER BY round(sum(share), 9), language) = 1
), missing AS (
    SELECT unnest(['marathi', 'malayalam', 'bengali', 'gujarati']) AS name EXCEPT SELECT language FROM crossed
), seeded AS (
    SELECT * REPLACE (share / nullif(sum(share) OVER (PARTITION BY measure), 0) AS share)
    FROM (FROM crossed UNION ALL
          SELECT crossed.* REPLACE (name AS language) FROM crossed JOIN donors USING (measure, language), missing)
)
SELECT * EXCLUDE (measure, share),
    coalesce(sum(share) FILTER (measure = 'ad_time'), 0) AS ad_time_share,
    coalesce(sum(share) FILTER (measure = 'reach'), 0) AS reach_share
FROM seeded
GROUP BY ALL
