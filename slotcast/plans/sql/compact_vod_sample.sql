-- The weighted 1-in-300 sample of video breaks.
WITH sampled AS (
    SELECT *, ('0x' || md5(adv_id)[:15])::BIGINT AS user_hash,
        list_sort(list_distinct(string_split(user_segment, ','))) AS tags
    FROM enriched_request_sample, (SELECT map(list(term), list(meaning)) AS bands FROM lookups WHERE kind = 'price_tag')
    WHERE ad_placement IN ('PREROLL', 'MIDROLL') AND user_hash % 300 = 1
)
SELECT cd, user_hash % 2147483645 AS user_key, break_slot_count AS slots_per_break, city, state, location_cluster,
    gender, age_bucket, ibt,
    coalesce(array_to_string([tag FOR tag IN tags IF regexp_full_match(tag, '[PE][0-9A-Z]{2}')], ','), '')
        AS third_party_cohorts,
    device_brand, device_model, device_carrier, device_platform,
    coalesce(array_to_string(list_sort([bands[tag] FOR tag IN tags]), ','), '') AS device_price,
    user_account_type, ad_placement, content_id, content_type, content_language, show_id, genre, season_no, channel,
    premium,
    coalesce(array_to_string([tag FOR tag IN tags IF starts_with(tag, 'NCCS_')], ','), '') AS nccs,
    count(*) AS break_num, sum(break_slot_count)::BIGINT AS slots
FROM sampled
GROUP BY ALL
