-- Members per load and expiry day.
WITH dated AS (SELECT *, make_timestamp(epoch_us(expiry_time))::DATE AS expiry_date FROM segment_members)
SELECT origin, segment, cd, expiry_date, (expiry_date - cd)::INT AS lifetime_days, count(*) AS members,
    count(DISTINCT dw_d_id) AS devices, (expiry_date > DATE '2024-07-01') IS TRUE AS still_valid
FROM dated
GROUP BY origin, segment, cd, expiry_date
