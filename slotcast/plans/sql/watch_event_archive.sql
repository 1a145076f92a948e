-- What each archive partition holds.
SELECT cd, hour(make_timestamp(epoch_us(received_at)))::INT AS hr, right(dw_p_id, 1) AS suffix, count(*) AS events,
    count(DISTINCT dw_p_id) AS profiles, sum(coalesce(watch_time, 0)) AS watch_time
FROM watch_events
WHERE suffix IN ('2', '8', 'a', 'e')
GROUP BY ALL
