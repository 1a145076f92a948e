-- Daily inventory per reported placement.
WITH counted AS (
    SELECT cd, ad_placement AS logged, content_id, content_type,
        count(DISTINCT break_id) AS breaks, count(DISTINCT request_id) AS calls
    FROM ad_requests GROUP BY ALL
)
SELECT cd, meaning AS ad_placement, sum(breaks)::BIGINT AS inventory, sum(calls)::BIGINT AS requests
FROM counted JOIN lookups ON kind = 'placement' AND term = upper(logged)
WHERE meaning != 'PREROLL' OR lower(content_type) IS DISTINCT FROM 'sport_live'
GROUP BY ALL
