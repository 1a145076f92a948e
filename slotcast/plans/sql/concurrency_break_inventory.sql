-- Inventory from the viewers at each break's start.
WITH minutes AS (
    SELECT cd, content_id, minute, sum(viewers) AS present FROM viewer_samples WHERE ssai_tag != '' AND viewers > 0
    GROUP BY ALL
)
SELECT cd, content_id, count(*) AS breaks, sum(break_end - break_start)::BIGINT AS break_seconds,
    sum(present) AS viewers, sum((break_end - break_start) / 10 * present) AS inventory
FROM clean_break_list JOIN minutes USING (cd, content_id)
WHERE mode = 'previous_row' AND minute = floor(break_start / 60)
GROUP BY ALL
