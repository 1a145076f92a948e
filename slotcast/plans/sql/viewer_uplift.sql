-- Daily viewers adjusted for free access.
WITH control AS (
    SELECT cd AS ds, count(DISTINCT dw_p_id) AS profiles FROM daily_watch
    WHERE dw_p_id IN (SELECT dw_p_id FROM ad_requests WHERE contains(lower(device_carrier), 'zuvo'))
    GROUP BY cd
), days AS (
    SELECT *, ds IN (SELECT cd FROM catalog_matches) AS has_match FROM daily_viewers LEFT JOIN control USING (ds)
)
SELECT ds, vv, coalesce(profiles, 0) AS control_viewers, vv - control_viewers AS other_viewers,
    if(has_match, 0.63::DOUBLE * control_viewers - other_viewers, 0) AS uplift, vv + uplift AS adjusted_vv
FROM days
