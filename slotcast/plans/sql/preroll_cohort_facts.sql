-- Live pre-roll per day and eighteen attributes.
SELECT cd, string_split(lower(demo_gender), ',')[1] AS gender,
    string_split(lower(demo_age_range), ',')[1] AS age_bucket,
    coalesce(language_name, 'unknown') AS language, coalesce(carrier_name, 'other') AS carrier,
    lower(city) AS city, lower(state) AS state, lower(location_cluster) AS location_cluster, lower(pincode) AS pincode,
    lower(ibt) AS ibt, lower(device_brand) AS device_brand, lower(device_model) AS device_model,
    lower(device_network_data) AS device_network_data, lower(device_platform) AS device_platform,
    lower(device_os_version) AS device_os_version, lower(device_app_version) AS device_app_version,
    lower(user_account_type) AS user_account_type, lower(content_type) AS content_type, 'cricket' AS content_genre,
    count(dw_d_id) AS inventory, count(DISTINCT dw_d_id) AS reach
FROM ad_requests
JOIN catalog_matches USING (cd, content_id)
LEFT JOIN language_names ON spelling = lower(content_language)
LEFT JOIN carrier_names USING (device_carrier)
WHERE focal AND lower(ad_placement) = 'preroll' AND lower(content_type) = 'sport_live'
GROUP BY ALL
