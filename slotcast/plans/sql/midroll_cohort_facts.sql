-- Ad time and reach per feed, place and cohort.
SELECT * EXCLUDE (dw_d_id, dw_p_id, seconds), sum(seconds) AS ad_time, count(DISTINCT dw_d_id) AS reach
FROM feed_overlaps
GROUP BY ALL
