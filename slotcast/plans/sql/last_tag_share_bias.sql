-- Metro shares by own and by last tag.
WITH changing AS (
    SELECT watch_time, tag AS event, first(tag) OVER (device_day ORDER BY received_at DESC, tag DESC) AS last
    FROM tagged_events WHERE dw_d_id IS NOT NULL AND tag IS NOT NULL
    WINDOW device_day AS (PARTITION BY cd, dw_d_id)
    QUALIFY count(DISTINCT tag) OVER device_day >= 2
), metros AS (
    SELECT basis, coalesce([one FOR one IN string_split(tag, ':') IF starts_with(one, 'M_')][1], '') AS metro,
        count(*) AS events, sum(coalesce(watch_time, 0)) AS watch_time
    FROM changing UNPIVOT (tag FOR basis IN (event, last)) GROUP BY ALL
)
SELECT *, events / sum(events) OVER one AS event_share, watch_time / nullif(sum(watch_time) OVER one, 0) AS time_share
FROM metros
WINDOW one AS (PARTITION BY basis)
