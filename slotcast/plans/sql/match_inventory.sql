-- Delivered inventory and reach per match.
SELECT cd, content_id, sum(seconds)::BIGINT AS ad_seconds, ad_seconds // 10 AS total_inventory,
    count(DISTINCT dw_d_id) AS total_reach
FROM billed_overlaps
GROUP BY cd, content_id
