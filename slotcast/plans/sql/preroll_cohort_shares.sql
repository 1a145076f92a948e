-- Pre-roll shares weighted by recency of appearance.
WITH recent AS (
    SELECT cd, coalesce(COLUMNS(* EXCLUDE (cd, inventory, reach)), ''), inventory, reach FROM preroll_cohort_facts
    WHERE cd < DATE '2024-07-01' QUALIFY dense_rank() OVER (ORDER BY cd DESC) <= 15
), weights AS (
    SELECT attribute, value,
        sum(inventory) / greatest(sum(sum(inventory)) OVER (PARTITION BY attribute), 1e-5) AS i,
        sum(reach) / greatest(sum(sum(reach)) OVER (PARTITION BY attribute), 1e-5) AS r
    FROM recent UNPIVOT (value FOR attribute IN (gender, age_bucket)) WHERE value != '' GROUP BY attribute, value
), spread AS (
    SELECT cd, coalesce(g.value, gender) AS gender, coalesce(a.value, age_bucket) AS age_bucket,
        recent.* EXCLUDE (cd, gender, age_bucket, inventory, reach),
        sum(list_product([inventory, g.i, a.i])) AS inventory, sum(list_product([reach, g.r, a.r])) AS reach
    FROM recent
    LEFT JOIN weights g ON g.attribute = if(gender = '', 'gender', NULL)
    LEFT JOIN weights a ON a.attribute = if(age_bucket = '', 'age_bucket', NULL)
    GROUP BY ALL
), daily AS (
    SELECT * REPLACE (coalesce(inventory / nullif(sum(inventory) OVER day, 0), 0) AS inventory,
        coalesce(reach / nullif(sum(reach) OVER day, 0), 0) AS reach)
    FROM spread WINDOW day AS (PARTITION BY cd)
), histories AS (
    SELECT * EXCLUDE (cd, inventory, reach), list(inventory ORDER BY cd DESC) AS i, list(reach ORDER BY cd DESC) AS r
    FROM daily GROUP BY ALL
)
SELECT h.* EXCLUDE (i, r), custom_cohort,
    list_sum([0.2 * 0.8 ^ (k - 1) * share FOR share, k IN i]) * time_part AS inventory_share,
    list_sum([0.2 * 0.8 ^ (k - 1) * share FOR share, k IN r]) * reach_part AS reach_share
FROM histories h CROSS JOIN custom_audience_parts
