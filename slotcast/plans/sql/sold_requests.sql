-- Hashed requests for sold on-demand placements, under their reported name.
SELECT r.* REPLACE (meaning AS ad_placement)
FROM hashed_requests r JOIN lookups ON kind = 'placement' AND term = upper(ad_placement)
WHERE meaning != 'PREROLL' OR lower(content_type) != 'sport_live'
