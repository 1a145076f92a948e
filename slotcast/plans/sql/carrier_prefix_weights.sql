-- Request-weighted prefixes of carrier texts.
SELECT left(lower(device_carrier), length) AS prefix, count(*) AS weight, count(DISTINCT lower(device_carrier)) AS names
FROM ad_requests, range(3, 10) r(length)
WHERE device_carrier IS NOT NULL
GROUP BY ALL
