-- Devices per match and full minute.
WITH instants AS (
    SELECT *, unnest(range(
        greatest(ceil(start_s / 60) * 60, epoch(cd))::BIGINT, least(end_s, epoch(cd) + 86400)::BIGINT, 60)) AS minute_s
    FROM billed_spans JOIN catalog_matches USING (cd, content_id)
    WHERE dw_d_id IS NOT NULL
)
SELECT cd, content_id, minute_s, count(DISTINCT dw_d_id) AS devices FROM instants GROUP BY ALL
