-- Distances between two tag distributions per match.
WITH weights AS (
    SELECT cd, content_id, coalesce(tag, '') AS tag, watch_time AS a, 0 AS b
    FROM tagged_events WHERE isfinite(watch_time) AND watch_time > 0
    UNION ALL
    SELECT cd, content_id, coalesce(ssai_tag, ''), 0, viewers FROM viewer_samples WHERE viewers > 0
), shares AS (
    SELECT cd, content_id, sum(a) / nullif(sum(sum(a)) OVER one, 0) AS p, sum(b) / nullif(sum(sum(b)) OVER one, 0) AS q
    FROM weights JOIN catalog_matches USING (cd, content_id)
    GROUP BY cd, content_id, tag
    WINDOW one AS (PARTITION BY cd, content_id)
)
SELECT cd, content_id, count(*) AS tags, list_cosine_similarity(list(p), list(q)) AS cosine,
    max(abs(p - q)) AS max_gap, sum(abs(p - q)) AS total_gap
FROM shares
WHERE p IS NOT NULL AND q IS NOT NULL
GROUP BY ALL
