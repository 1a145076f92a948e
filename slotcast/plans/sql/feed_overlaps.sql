-- Every overlap of a focal match's report with a break of its feed.
SELECT e.cd, e.content_id, b.playout_id, e.language, e.platform, e.country, e.city, e.state,
    coalesce(own.cohort, borrowed.cohort) AS cohort, e.dw_d_id, e.dw_p_id,
    least(end_s, break_end) - greatest(start_s, break_start) AS seconds
FROM watched_spans e
JOIN catalog_matches m ON m.cd = e.cd AND m.content_id = e.content_id AND m.focal
JOIN playout_breaks b ON b.cd = e.cd AND b.content_id = e.content_id AND b.language = e.language
    AND b.country = e.country
LEFT JOIN text_cohorts own ON own.origin = 'event' AND text = user_segments AND own.cohort != ''
LEFT JOIN device_cohorts borrowed ON borrowed.cd = e.cd AND borrowed.dw_d_id = e.dw_d_id
WHERE b.platform IN (e.platform, 'na') AND seconds > 0
