-- Pre-roll volume per match and tier.
WITH counted AS (
    SELECT cd, content_id,
        if(user_account_type = '' OR contains(lower(user_account_type), 'subscribed_free'), 'free', 'sub') AS tier,
        count(DISTINCT break_id) AS inventory, count(DISTINCT request_id) AS requests,
        count(DISTINCT dw_p_id) AS profiles, count(DISTINCT dw_d_id) AS devices,
        sum(coalesce(break_slot_count, 0))::BIGINT AS slots
    FROM ad_requests JOIN catalog_matches USING (cd, content_id)
    WHERE lower(ad_placement) = 'preroll'
    GROUP BY ALL
)
SELECT counted.*, slots / nullif(inventory, 0) AS slots_per_break,
    inventory / nullif(profiles, 0) AS sessions_per_profile,
    profiles / nullif(if(tier = 'free', free_viewers, sub_viewers), 0) AS reach_ratio
FROM counted LEFT JOIN match_audience USING (cd, content_id)
