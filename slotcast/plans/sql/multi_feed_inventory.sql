-- Inventory and reach under three break lists.
WITH feed_lists AS (
    SELECT DISTINCT language, cd, content_id, break_start, break_end FROM valid_feed_breaks
    WHERE language IN ('hindi', 'english') AND platform = 'android' AND country = 'in'
), pairs AS (
    SELECT 'billed' AS list, * FROM billed_overlaps
    UNION ALL
    SELECT language, cd, content_id, dw_d_id,
        (least(end_s, break_end) - greatest(start_s, break_start))::BIGINT AS seconds
    FROM billed_spans JOIN feed_lists USING (cd, content_id) WHERE seconds > 0
), per_match AS (
    SELECT season, cd, content_id, nullif(sum(seconds) // 10, 0) AS slots, nullif(count(DISTINCT dw_d_id), 0) AS devices
    FROM season_matches LEFT JOIN pairs USING (cd, content_id) GROUP BY season, cd, content_id, list
), per_season AS (
    SELECT season, nullif(sum(seconds) // 10, 0) AS slots, nullif(count(DISTINCT dw_d_id), 0) AS devices
    FROM season_matches LEFT JOIN pairs USING (cd, content_id) GROUP BY season, list
)
SELECT 'match' AS level, season, cd, content_id,
    coalesce(floor(avg(slots)), -1)::BIGINT AS inventory, coalesce(floor(avg(devices)), -1)::BIGINT AS reach
FROM per_match GROUP BY season, cd, content_id
UNION ALL
SELECT 'season', season, NULL, NULL, coalesce(max(slots), -1)::BIGINT, coalesce(max(devices), -1)
FROM per_season GROUP BY season
