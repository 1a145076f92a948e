-- Sign-ups and registered accounts per day.
WITH sign_ups AS (
    SELECT pid, min((try_strptime(joinedon, '%Y-%m-%dT%H:%M:%S.%gZ') + INTERVAL 330 MINUTE)::DATE) AS day
    FROM user_accounts
    WHERE userstatus != 'guest' AND regexp_full_match(joinedon, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}Z')
    GROUP BY pid
)
SELECT ds, count(*) FILTER (day = ds) AS joined, count(day) AS registered
FROM history_days LEFT JOIN sign_ups ON day <= ds
GROUP BY ds
