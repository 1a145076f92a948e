-- Every match times every cohort, restricted and rescaled one list at a time.
WITH best AS (
    FROM upcoming_match_totals QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY inventory DESC,
        tournament_id) = 1
), split AS (
    SELECT match_id, s.* EXCLUDE (ad_time_share, reach_share), tournament_id, season_id, request_id,
        content_languages, platforms_supported, inventory * ad_time_share AS i, reach * reach_share AS r,
        sum(i) OVER one AS all_i, sum(r) OVER one AS all_r
    FROM best CROSS JOIN midroll_cohort_shares s
    WINDOW one AS (PARTITION BY match_id)
), by_language AS (
    SELECT * REPLACE (i * all_i / nullif(sum(i) OVER one, 0) AS i, r * all_r / nullif(sum(r) OVER one, 0) AS r)
    FROM split WHERE content_languages = [] OR list_contains(content_languages, language)
    WINDOW one AS (PARTITION BY match_id)
), by_platform AS (
    SELECT * REPLACE (i * all_i / nullif(sum(i) OVER one, 0) AS i, r * all_r / nullif(sum(r) OVER one, 0) AS r)
    FROM by_language WHERE platforms_supported = [] OR list_contains(platforms_supported, platform)
    WINDOW one AS (PARTITION BY match_id)
)
SELECT * EXCLUDE (content_languages, platforms_supported, i, r, all_i, all_r), 'MIDROLL' AS ad_placement,
    floor(round(i, 6))::BIGINT AS inventory, floor(round(r, 6))::BIGINT AS reach
FROM by_platform
WHERE inventory >= 1 AND reach >= 1 AND length(city) != 1
