-- The day and content id of every catalog match.
SELECT start_date AS cd, content_id, bool_or(focal) AS focal
FROM live_match_catalog
WHERE start_date IS NOT NULL
GROUP BY ALL
