-- Devices per day by their number of delivery tags.
SELECT cd, tag_count, count(*) AS devices, count(*) / sum(count(*)) OVER (PARTITION BY cd) AS share
FROM (SELECT cd, count(DISTINCT tag) AS tag_count FROM tagged_events WHERE dw_d_id IS NOT NULL GROUP BY cd, dw_d_id)
GROUP BY cd, tag_count
