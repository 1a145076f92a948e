-- Breaks per feed and platform.
SELECT cd, content_id, playout_id, language, country,
    unnest(coalesce(string_split(platforms, '|'), [NULL])) AS platform,
    creative_path, break_start, break_end
FROM timed_playout_rows
