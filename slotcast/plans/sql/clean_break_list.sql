-- One break list per match, by the previous-row rule and by merging.
WITH ordered AS (
    SELECT *, lag(break_end) OVER by_time AS previous_end,
        max(break_end) OVER (by_time ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_end
    FROM (SELECT DISTINCT cd, content_id, break_start, break_end FROM valid_feed_breaks)
    WINDOW by_time AS (PARTITION BY cd, content_id ORDER BY break_start, break_end)
), islands AS (
    SELECT *, count(*) FILTER (break_start >= latest_end)
        OVER (PARTITION BY cd, content_id ORDER BY break_start, break_end) AS island
    FROM ordered
)
SELECT 'previous_row' AS mode, cd, content_id, break_start, break_end
FROM ordered WHERE previous_end IS NULL OR break_start >= previous_end
UNION ALL
SELECT 'merged', cd, content_id, min(break_start), max(break_end) FROM islands GROUP BY cd, content_id, island
