-- The cohort of each device's longest ad request segment of a day.
SELECT cd, dw_d_id, cohort
FROM ad_requests JOIN text_cohorts ON origin = 'ad_request' AND text = user_segment
QUALIFY row_number() OVER (PARTITION BY cd, dw_d_id ORDER BY length(user_segment) DESC, user_segment DESC) = 1
