-- Every known engagement label of every distinct training row.
SELECT *
FROM distinct_training_matches
UNPIVOT (target FOR label IN (frees_watching_match_rate, subscribers_watching_match_rate, watch_time_per_free_per_match,
    watch_time_per_subscriber_per_match, reach_rate, preroll_free_sessions, preroll_sub_sessions))
WHERE target >= 0
