-- Daily shares of devices and breaks that lack an attribute.
WITH devices AS (
    SELECT cd, dw_d_id, count(*) FILTER (origin = 'event') = 0 AS event_tags,
        count(*) FILTER (cohort != '') = 0 AS any_tags,
        count(*) FILTER (contains('|' || cohort, '|NCCS_')) = 0 AS social_class
    FROM watch_cohort_tags WHERE dw_d_id IS NOT NULL GROUP BY cd, dw_d_id
), checked AS (
    SELECT cd, check_name, lacks FROM devices UNPIVOT (lacks FOR check_name IN (event_tags, any_tags, social_class))
    UNION ALL
    SELECT cd, 'break_platform', coalesce(lower(trim(platform, ' ')), '') IN ('', 'na') FROM playout_log
)
SELECT cd, check_name, count(*) AS total, count(*) FILTER (lacks) AS missing, missing / total AS missing_share
FROM checked
GROUP BY cd, check_name
