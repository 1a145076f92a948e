-- The catalog matches of every season.
SELECT DISTINCT season, start_date AS cd, content_id
FROM live_match_catalog
WHERE season IS NOT NULL AND start_date IS NOT NULL
