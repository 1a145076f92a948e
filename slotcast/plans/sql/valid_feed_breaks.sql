-- Feed breaks that are real ads of a plausible length.
SELECT *
FROM playout_breaks
WHERE content_id IS NOT NULL AND break_end - break_start BETWEEN 1 AND 3599 AND creative_path != 'aston'
