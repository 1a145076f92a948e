-- Player reports as spans.
SELECT * EXCLUDE (user_segments) FROM watched_spans
