-- The forecast, by historical means, of every version of every booking that can have one.
WITH means AS (
    SELECT fetch_id, entry,
        avg(total_frees_number) FILTER (total_frees_number >= 0)
            * avg(frees_watching_match_rate) FILTER (frees_watching_match_rate >= 0) AS free_viewers,
        avg(total_subscribers_number) FILTER (total_subscribers_number >= 0)
            * avg(subscribers_watching_match_rate) FILTER (subscribers_watching_match_rate >= 0) AS sub_viewers,
        free_viewers * avg(watch_time_per_free_per_match) FILTER (watch_time_per_free_per_match >= 0) AS free_minutes,
        sub_viewers * avg(watch_time_per_subscriber_per_match) FILTER (watch_time_per_subscriber_per_match >= 0)
            AS sub_minutes,
        avg(preroll_free_sessions) FILTER (preroll_free_sessions >= 0) AS free_sessions,
        avg(preroll_sub_sessions) FILTER (preroll_sub_sessions >= 0) AS sub_sessions,
        avg(reach_rate) FILTER (reach_rate >= 0) AS mean_reach_rate
    FROM booking_history b
    JOIN training_matches ON list_contains(match_type, match_category) AND list_contains(vod_type, b.tournament_type)
    GROUP BY fetch_id, entry
)
SELECT *, (free_minutes + sub_minutes) / nullif(estimated_match_duration, 0) AS concurrency,
    floor(round(concurrency * break_seconds / 10, 6))::BIGINT AS inventory,
    floor(round(free_viewers + sub_viewers, 6))::BIGINT AS reach,
    floor(round(free_viewers * if(tournament_type = 'avod', sub_sessions, free_sessions) + sub_viewers * sub_sessions,
        6))::BIGINT
        AS preroll_inventory
FROM booking_history JOIN means USING (fetch_id, entry)
WHERE estimated_match_duration > 0 AND inventory IS NOT NULL AND preroll_inventory IS NOT NULL
