-- Tokens that differ between a device's consecutive tags.
WITH steps AS (
    SELECT dw_d_id, list_distinct(string_split(tag, ':')) AS later,
        lag(list_distinct(string_split(tag, ':'))) OVER (PARTITION BY cd, dw_d_id ORDER BY received_at, tag) AS earlier
    FROM (SELECT DISTINCT cd, dw_d_id, received_at, tag FROM tagged_events
        WHERE dw_d_id IS NOT NULL AND tag IS NOT NULL)
), moved AS (
    SELECT dw_d_id, 'added' AS direction, unnest([one FOR one IN later IF NOT list_contains(earlier, one)]) AS token
    FROM steps
    UNION ALL
    SELECT dw_d_id, 'removed', unnest([one FOR one IN earlier IF NOT list_contains(later, one)]) FROM steps
)
SELECT token, direction, count(*) AS changes, count(DISTINCT dw_d_id) AS devices FROM moved WHERE token != ''
GROUP BY ALL
