-- Legacy log lines as breaks on named feeds.
WITH parsed AS (
    SELECT file_path, line_no,
        regexp_extract(lower(file_path), '^(\d{4}-\d\d-\d\d)/([^_/]+)_([^_/]+)_([^_/]+)_([^_/]+)_[^_/]+\.csv$',
            ['day', 'matchup', 'language', 'platform', 'country']) AS path,
        epoch(try_strptime(upper(start_time), ['%H:%M:%S', '%I:%M:%S %p'])::TIME)::BIGINT AS clock,
        coalesce(try_cast(regexp_extract(duration, '^\d{1,5}$') AS INT),
            epoch(try_strptime(duration, '%H:%M:%S')::TIME)::INT) AS seconds
    FROM legacy_log_ingest
    WHERE status = 'ok'
)
SELECT file_path, line_no, try_cast(path.day AS DATE) AS log_date, path.matchup,
    list_min([{edits: levenshtein(name, path.language), place: place, name: name} FOR name, place IN
        ['hindi', 'english', 'bengali', 'dugout', 'tamil', 'telugu', 'malayalam', 'kannada', 'marathi']]).name
        AS language,
    path.platform, path.country,
    epoch(log_date)::BIGINT + clock + if(clock < 10800, 86400, 0) - 19800 AS break_start, seconds
FROM parsed
WHERE break_start IS NOT NULL AND seconds IS NOT NULL
