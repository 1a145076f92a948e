-- What each tag leads to, counted from the sample itself.
WITH named AS (
    SELECT cd, user_key, break_num, slots, city, state, location_cluster AS locationCluster, gender,
        age_bucket AS ageBucket, ibt, third_party_cohorts AS thirdPartyCohorts, device_brand AS deviceBrand,
        device_model AS deviceModel, device_carrier AS deviceCarrier, device_platform AS devicePlatform,
        device_price AS devicePrice, user_account_type AS userAccountType, ad_placement AS adPlacement,
        content_id AS contentId, content_type AS contentType, content_language AS contentLanguage, show_id AS showId,
        genre, season_no AS seasonNo, channel,
        CASE premium WHEN true THEN 'True' WHEN false THEN 'False' END AS premium, nccs
    FROM compact_vod_sample
), tags AS (
    SELECT *, unnest(list_distinct(string_split(coalesce(cell, 'None'), ','))) AS tag
    FROM named UNPIVOT INCLUDE NULLS (cell FOR attribute IN (COLUMNS(* EXCLUDE (cd, user_key, break_num, slots))))
)
SELECT cd, attribute, tag, count(*) AS row_count, count(DISTINCT user_key) AS users, sum(break_num)::BIGINT AS breaks,
    sum(coalesce(slots, 0))::BIGINT AS slots
FROM tags
GROUP BY ALL
