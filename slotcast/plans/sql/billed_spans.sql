-- Player reports in whole seconds, ending no later than they were received.
SELECT cd, content_id, dw_d_id,
    floor(least(coalesce(ts_occurred_ms / 1000, epoch(event_time)), epoch(received_at)))::BIGINT AS end_s,
    end_s - floor(watch_time) AS start_s
FROM watch_events
WHERE isfinite(watch_time) AND watch_time > 0
