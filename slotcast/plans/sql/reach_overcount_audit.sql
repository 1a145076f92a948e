-- Summed against distinct reach per match.
WITH summed AS (
    SELECT cd, content_id, sum(reach)::BIGINT AS summed_reach, sum(ad_time) AS ad_time FROM midroll_cohort_facts
    GROUP BY ALL
), devices AS (
    SELECT cd, content_id, count(DISTINCT dw_d_id) AS distinct_reach FROM feed_overlaps GROUP BY ALL
)
SELECT cd, content_id, summed_reach, distinct_reach, summed_reach / nullif(distinct_reach, 0) AS overcount, ad_time,
    ad_seconds AS label_seconds, total_reach AS label_reach, ad_time / nullif(ad_seconds, 0) AS time_ratio,
    distinct_reach / nullif(total_reach, 0) AS reach_ratio
FROM summed JOIN devices USING (cd, content_id) LEFT JOIN match_inventory USING (cd, content_id)
