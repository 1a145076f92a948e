-- Free viewers' engagement under mostly open access.
WITH known AS (
    SELECT match_type[1] AS match_type, match_stage[1] AS match_stage, vod_type, free_timer,
        if(frees_watching_match_rate >= 0, frees_watching_match_rate, NULL) AS rate,
        if(watch_time_per_free_per_match >= 0, watch_time_per_free_per_match, NULL) AS minutes
    FROM training_matches
)
SELECT match_type, match_stage,
    avg(rate) FILTER (list_contains(vod_type, 'svod')) AS paid_rate,
    avg(rate) FILTER (list_contains(vod_type, 'avod')) AS mixed_rate,
    (mixed_rate - 0.25 * paid_rate) / 0.75 AS open_rate,
    avg(minutes) FILTER (list_contains(free_timer, '5')) AS short_minutes,
    avg(minutes) FILTER (list_contains(free_timer, '1000')) AS long_minutes,
    0.25 * least(short_minutes, long_minutes) + 0.75 * greatest(short_minutes, long_minutes) AS blended_minutes
FROM known
WHERE match_type IS NOT NULL AND match_stage IS NOT NULL
GROUP BY match_type, match_stage
