-- Every booking times every cohort, restricted and rescaled one list at a time.
WITH split AS (
    SELECT tournament_id, match_id, s.* EXCLUDE (inventory_share, reach_share), season_id, request_id,
        content_languages, platforms_supported, preroll_inventory * inventory_share AS i, reach * reach_share AS r,
        sum(i) OVER one AS all_i, sum(r) OVER one AS all_r
    FROM upcoming_match_totals CROSS JOIN preroll_cohort_shares s
    WINDOW one AS (PARTITION BY tournament_id, match_id)
), by_language AS (
    SELECT * REPLACE (i * all_i / nullif(sum(i) OVER one, 0) AS i, r * all_r / nullif(sum(r) OVER one, 0) AS r)
    FROM split WHERE content_languages = [] OR list_contains(content_languages, language)
    WINDOW one AS (PARTITION BY tournament_id, match_id)
), by_platform AS (
    SELECT * REPLACE (i * all_i / nullif(sum(i) OVER one, 0) AS i, r * all_r / nullif(sum(r) OVER one, 0) AS r)
    FROM by_language WHERE platforms_supported = [] OR list_contains(platforms_supported, device_platform)
    WINDOW one AS (PARTITION BY tournament_id, match_id)
)
SELECT * EXCLUDE (content_languages, platforms_supported, i, r, all_i, all_r), 'PREROLL' AS ad_placement,
    floor(round(i, 6))::BIGINT AS inventory, floor(round(r, 6))::BIGINT AS reach
FROM by_platform
WHERE inventory >= 1 AND reach >= 1 AND length(city) != 1
