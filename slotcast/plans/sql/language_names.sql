-- The standard name of every lower-cased language spelling in the logs.
SELECT spelling, coalesce(arg_max(meaning, length(term)), spelling) AS language_name
FROM (SELECT lower(audio_language) AS spelling FROM watch_events UNION SELECT lower(content_language) FROM ad_requests)
LEFT JOIN lookups ON kind = 'language' AND starts_with(spelling, term)
WHERE spelling != ''
GROUP BY spelling
