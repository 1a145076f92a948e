-- Player reports as spans, still with their segments.
WITH ended AS (
    SELECT *, coalesce(floor(ts_occurred_ms / 1000), floor(epoch(event_time)))::BIGINT AS end_s,
        coalesce(lower(language), language_name, 'unknown') AS feed
    FROM watch_events LEFT JOIN language_names ON spelling = lower(audio_language)
)
SELECT cd, dw_d_id, dw_p_id, content_id, end_s - watch_time AS start_s, end_s,
    if(feed IN ('', 'na', 'unknown language'), if(end_s % 2 = 0, 'hindi', 'english'), feed) AS language,
    lower(platform) AS platform, lower(country) AS country, lower(city) AS city, lower(state) AS state, user_segments
FROM ended
WHERE end_s IS NOT NULL AND isfinite(watch_time) AND watch_time > 0
