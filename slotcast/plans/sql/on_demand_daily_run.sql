-- Each day's rows after every stage.
SELECT cd, count(*) AS request_rows,
    (SELECT count(*) FROM request_backup_sample WHERE cd = r.cd) AS backup_rows,
    (SELECT count(*) FROM enriched_request_sample WHERE cd = r.cd) AS enriched_rows,
    (SELECT count(*) FROM compact_vod_sample WHERE cd = r.cd) AS compact_rows,
    (SELECT count(*) FROM targeting_index WHERE cd = r.cd) AS index_tags,
    (SELECT coalesce(sum(inventory), 0)::BIGINT FROM placement_inventory WHERE cd = r.cd) AS inventory
FROM ad_requests r
WHERE cd < DATE '2024-07-01'
GROUP BY cd
