-- The content id of every logged matchup.
WITH logged AS (
    SELECT log_date, matchup,
        row_number() OVER (PARTITION BY log_date ORDER BY min(break_start), matchup)::INT AS day_rank,
        min(break_start) AS first_break, count(DISTINCT file_path) AS files, count(*) AS break_rows
    FROM legacy_log_repair
    GROUP BY log_date, matchup
)
SELECT logged.*, ids[day_rank] AS content_id
FROM logged
LEFT JOIN (SELECT cd, list(content_id ORDER BY content_id) AS ids FROM catalog_matches GROUP BY cd) ON cd = log_date
