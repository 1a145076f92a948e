-- Actual against fitted minutes per tournament and tier.
WITH tiers AS (
    SELECT tournament, match_type, vod_type, 'free' AS tier, total_frees_number AS base,
        match_active_free_num AS viewers,
        frees_watching_match_rate AS rate, watch_time_per_free_per_match AS minutes
    FROM training_matches
    UNION ALL
    SELECT tournament, match_type, vod_type, 'sub', total_subscribers_number, match_active_sub_num,
        subscribers_watching_match_rate, watch_time_per_subscriber_per_match
    FROM training_matches
), fits AS (
    SELECT *, base * avg(rate) OVER alike * avg(minutes) OVER alike AS fitted FROM tiers
    WHERE base >= 0 AND viewers >= 0 AND rate >= 0 AND minutes >= 0
    WINDOW alike AS (PARTITION BY tier, match_type, vod_type)
)
SELECT tournament, tier, count(*) AS matches, avg(viewers * minutes) AS actual_minutes, avg(fitted) AS fitted_minutes,
    actual_minutes - fitted_minutes AS bias
FROM fits
GROUP BY tournament, tier
