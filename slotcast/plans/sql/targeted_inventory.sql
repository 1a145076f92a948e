-- Scaled daily volume of mid-roll for young adults, by filtering the sample itself.
SELECT cd, 300 * count(DISTINCT user_key) AS users, 300 * sum(break_num)::BIGINT AS breaks,
    300 * sum(coalesce(slots, 0))::BIGINT AS slots
FROM compact_vod_sample
WHERE ad_placement = 'MIDROLL' AND list_has_any(string_split(age_bucket, ','), ['18-24', '25-34'])
GROUP BY cd
