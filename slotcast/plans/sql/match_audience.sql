-- Viewers and mean minutes per match and tier.
SELECT cd, content_id,
    count(DISTINCT dw_p_id) FILTER (tier = 'free') AS free_viewers,
    count(DISTINCT dw_p_id) FILTER (tier = 'sub') AS sub_viewers,
    sum(coalesce(watch_time, 0)) FILTER (tier = 'free') / 60 / nullif(free_viewers, 0) AS free_minutes,
    sum(coalesce(watch_time, 0)) FILTER (tier = 'sub') / 60 / nullif(sub_viewers, 0) AS sub_minutes
FROM tiered_viewing JOIN catalog_matches USING (cd, content_id)
GROUP BY cd, content_id
