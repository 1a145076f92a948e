"""Input table schemas. ``cd`` is the ingestion date."""

INPUT_SCHEMAS = {
    "watch_events": """
        cd date, dw_d_id string, dw_p_id string, content_id string, event_time timestamp,
        ts_occurred_ms bigint, received_at timestamp, watch_time double, language string,
        audio_language string, platform string, country string, city string, state string,
        user_segments string
    """,
    "daily_watch": """
        cd date, dw_p_id string, dw_d_id string, content_id string, subscription_status string,
        cms_genre string, watch_time double
    """,
    "ad_requests": """
        cd date, hr int, adv_id string, dw_d_id string, dw_p_id string, request_id string,
        break_id string, break_slot_count int, ad_placement string, content_id string,
        content_type string, content_language string, city string, state string,
        location_cluster string, pincode string, demo_gender string, demo_age_range string,
        demo_source string, ibt string, device_brand string, device_model string,
        device_carrier string, device_network_data string, device_platform string,
        device_os_version string, device_app_version string, user_account_type string,
        custom_tags string, user_segment string
    """,
    "live_concurrency": """
        cd date, sample_time timestamp, content_id string, content_language string, ssai_tag string,
        no_user string
    """,
    "segment_members": """
        cd date, hr int, origin string, segment string, dw_d_id string, tag_type string,
        expiry_time timestamp
    """,
    "user_accounts": """
        pid string, joinedon string, userstatus string, gender string,
        subscriptions array<struct<
            order_start_date: date, actual_order_end_date: date, is_cancel: int, partner: string,
            billing_interval_unit: string, billing_frequency: string>>
    """,
    "legacy_logs": "file_path string, body binary",
    "playout_log": """
        file_name string, cd date, sr_no string, start_date string, start_time string,
        playout_id string, content_id string, language string, tenant string, stream_type string,
        platform string, creative_id string, break_id string, creative_path string, end_date string,
        end_time string, actual_time string, delivered_time string
    """,
    "cms_records": """
        contentid string, origin string, contenttype string, title string, premium boolean,
        deleted boolean, showcontentid string, primarygenre string, seasonno string,
        channelname string, tournamentid string, sportsseasonid string, sportsseasonname string,
        shortsummary string, gamename string, languageid string, startdate bigint, enddate bigint,
        freeduration bigint, monetisable boolean, hidden boolean, replay boolean, highlight boolean
    """,
    "booking_requests": "fetch_id bigint, cd date, body string",
    "training_matches": """
        content_id string, match_date date, tournament string, vod_type array<string>,
        match_stage array<string>, tournament_name array<string>, match_type array<string>,
        if_contain_home_team array<string>, if_holiday array<string>, match_time array<string>,
        if_weekend array<string>, tournament_type array<string>, teams array<string>,
        continents array<string>, teams_tier array<string>, free_timer array<string>,
        frees_watching_match_rate double, watch_time_per_free_per_match double,
        subscribers_watching_match_rate double, watch_time_per_subscriber_per_match double,
        reach_rate double, total_frees_number double, total_subscribers_number double,
        preroll_free_sessions double, preroll_sub_sessions double, total_reach bigint,
        total_inventory bigint, match_active_free_num bigint, match_active_sub_num bigint,
        preroll_free_inventory bigint, preroll_sub_inventory bigint
    """,
    "lookups": "kind string, term string, meaning string",
    "ad_sets": """
        ad_set_id bigint, name string, start_date date, end_date date, impression_target bigint,
        frequency_cap int, targeting array<struct<attribute: string, tag: string, excluded: boolean>>
    """,
    "forecast_runs": """
        forecast_id bigint, origin string, run_date date, content_id string, match_date date,
        free_viewers bigint, sub_viewers bigint, free_minutes bigint, sub_minutes bigint,
        inventory bigint, reach bigint
    """,
    "orders": "o_orderkey bigint, o_orderstatus string, o_totalprice double",
    "lineitem": "l_orderkey bigint, l_partkey bigint, l_quantity double, l_shipdate timestamp_ntz",
    "part": "p_partkey bigint, p_type string, p_size int",
}
