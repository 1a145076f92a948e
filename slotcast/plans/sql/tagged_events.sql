-- Watch events with their delivery tag.
SELECT cd, content_id, dw_d_id, received_at, watch_time, delivery_tag AS tag
FROM watch_events LEFT JOIN segment_tags USING (user_segments)
