-- Mean daily viewers over each tournament's booked days.
SELECT tournament, count(*) AS match_days, avg(free_vv) AS total_frees_number, avg(sub_vv) AS total_subscribers_number
FROM (SELECT DISTINCT season_name AS tournament, match_date AS ds FROM booking_snapshot)
JOIN daily_viewers USING (ds)
GROUP BY tournament
