-- Every event's cohort and where it came from.
SELECT cd, dw_d_id, content_id, coalesce(own.cohort, borrowed.cohort) AS cohort,
    CASE WHEN own.cohort IS NOT NULL THEN 'event' WHEN borrowed.cohort IS NOT NULL THEN 'ad_request' ELSE 'none' END
        AS origin
FROM watch_events
LEFT JOIN text_cohorts own ON own.origin = 'event' AND text = user_segments AND own.cohort != ''
LEFT JOIN device_cohorts borrowed USING (cd, dw_d_id)
