-- The cleaned one-percent sample.
SELECT cd, hr, adv_id, coalesce(request_id, '') AS request_id, coalesce(break_id, '') AS break_id, break_slot_count,
    ad_placement, coalesce(r.content_id, '') AS content_id, coalesce(lower(content_type), '') AS content_type,
    coalesce(language_name, 'unknown') AS content_language,
    coalesce(lower(COLUMNS(['city', 'state', 'location_cluster', 'pincode'])), ''),
    coalesce(array_to_string(list_sort(list_distinct(string_split(lower(demo_gender), ','))), ','), '') AS gender,
    coalesce(array_to_string(list_sort(list_distinct(string_split(lower(demo_age_range), ','))), ','), '')
        AS age_bucket,
    coalesce(demo_source, '') AS demo_source,
    coalesce(array_to_string(list_sort(list_distinct(string_split(lower(ibt), ','))), ','), '') AS ibt,
    coalesce(lower(device_brand), '') AS device_brand,
    coalesce(string_split(lower(device_model), '%20')[1], '') AS device_model,
    coalesce(carrier_name, 'other') AS device_carrier,
    coalesce(lower(COLUMNS('device_(network_data|platform|os_version|app_version)|user_account_type')), ''),
    coalesce(custom_tags, '') AS custom_tags, coalesce(user_segment, '') AS user_segment,
    coalesce(show_id, '') AS show_id,
    coalesce(lower(genre), '') AS genre, coalesce(lower(title), '') AS title, season_no,
    coalesce(lower(channel), '') AS channel, premium
FROM sold_requests r
LEFT JOIN content_catalog c ON c.content_id = r.content_id AND preferred
LEFT JOIN language_names ON spelling = lower(content_language)
LEFT JOIN carrier_names USING (device_carrier)
WHERE user_hash % 100 = 1
