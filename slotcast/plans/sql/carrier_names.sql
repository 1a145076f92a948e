-- The carrier behind every carrier text of the request log that names one.
SELECT device_carrier, arg_min(term, try_cast(meaning AS INT)) AS carrier_name
FROM (SELECT DISTINCT device_carrier FROM ad_requests)
JOIN lookups ON kind = 'carrier' AND contains(lower(device_carrier), term)
GROUP BY ALL
