-- The ad load of every feed.
WITH feeds AS (
    SELECT content_id, playout_id, count(DISTINCT break_id) AS breaks,
        coalesce(sum(epoch(try_strptime(delivered_time, '%H:%M:%S')::TIME)), 0)::BIGINT AS total_seconds,
        total_seconds / nullif(breaks, 0) AS mean_seconds,
        (max(break_end) - min(break_start)) / 60 AS span_minutes
    FROM timed_playout_rows
    WHERE lower(creative_path) = 'ssaid' AND content_id IS NOT NULL
    GROUP BY content_id, playout_id
)
SELECT *, row_number() OVER (PARTITION BY content_id ORDER BY breaks DESC, mean_seconds DESC, playout_id) = 1 AS chosen
FROM feeds
