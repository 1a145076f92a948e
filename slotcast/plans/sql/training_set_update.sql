-- The labelled rows to append to the training table.
SELECT content_id, match_date, tournament, total_frees_number, total_subscribers_number,
    free_viewers AS match_active_free_num, sub_viewers AS match_active_sub_num,
    free_viewers / nullif(total_frees_number, 0) AS frees_watching_match_rate,
    sub_viewers / nullif(total_subscribers_number, 0) AS subscribers_watching_match_rate,
    free_minutes AS watch_time_per_free_per_match, sub_minutes AS watch_time_per_subscriber_per_match,
    total_inventory, total_reach, f.inventory AS preroll_free_inventory, s.inventory AS preroll_sub_inventory,
    f.inventory / free_viewers AS preroll_free_sessions, s.inventory / sub_viewers AS preroll_sub_sessions
FROM (SELECT *, match_date AS cd FROM training_candidates)
JOIN match_inventory USING (cd, content_id)
JOIN match_audience USING (cd, content_id)
JOIN preroll_session_stats f USING (cd, content_id)
JOIN preroll_session_stats s USING (cd, content_id)
LEFT JOIN tournament_daily_viewers USING (tournament)
WHERE free_viewers > 0 AND sub_viewers > 0 AND f.tier = 'free' AND s.tier = 'sub'
