-- Attribute shares of all profiles against those of the quarter sample.
WITH tags AS (
    SELECT DISTINCT cohort, gender, age, nccs, price FROM decoded_cohort_facts
), pairs AS (
    SELECT cd, seconds, if(right(dw_p_id, 1) IN ('2', '8', 'a', 'e'), seconds, 0) AS sampled,
        coalesce(COLUMNS(['country', 'platform', 'city', 'state']), ''),
        if(language LIKE 'english%', 'english', language) AS language, gender, age, nccs, price
    FROM feed_overlaps o JOIN tags ON tags.cohort IS NOT DISTINCT FROM o.cohort
), shares AS (
    SELECT cd, attribute, sum(seconds) / sum(sum(seconds)) OVER one AS p,
        coalesce(sum(sampled) / nullif(sum(sum(sampled)) OVER one, 0), 0) AS q
    FROM pairs UNPIVOT (value FOR attribute IN (country, platform, city, state, language, gender, age, nccs, price))
    GROUP BY cd, attribute, value
    WINDOW one AS (PARTITION BY cd, attribute)
)
SELECT cd, attribute, count(*) AS distinct_values, sum(p * q) / nullif(sqrt(sum(p * p) * sum(q * q)), 0) AS cosine,
    max(abs(p - q)) AS max_gap, sum(abs(p - q)) AS total_gap, sum(q) = 0 AS empty_sample
FROM shares
GROUP BY ALL
