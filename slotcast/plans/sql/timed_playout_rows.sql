-- Broadcast log rows with readable times, in epoch seconds.
WITH timed AS (
    SELECT *, [
        if(regexp_full_match(stamp,
            '\d{4}-\d\d-\d\d (([01]?\d|2[0-3])(:[0-5]\d){2}|(0?[1-9]|1[0-2])(:[0-5]\d){2} [AP]M)'),
            epoch(try_strptime(stamp, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %I:%M:%S %p']))::BIGINT - 19800, NULL)
        FOR stamp IN [start_date || ' ' || upper(trim(start_time, ' ')), end_date || ' ' || upper(trim(end_time, ' '))]
    ] AS instants
    FROM playout_log
)
SELECT cd, trim(content_id, ' ') AS content_id, lower(trim(playout_id, ' ')) AS playout_id,
    lower(trim(language, ' ')) AS language, lower(trim(tenant, ' ')) AS country,
    lower(trim(platform, ' ')) AS platforms,
    creative_path, break_id, delivered_time, instants[1] AS break_start, instants[2] AS break_end
FROM timed
WHERE break_start IS NOT NULL AND break_end IS NOT NULL
