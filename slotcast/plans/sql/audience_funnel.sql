-- Base, active profiles and viewers per match and tier.
WITH viewing AS (
    SELECT v.*, m.cd IS NOT NULL AS of_match FROM tiered_viewing v LEFT JOIN catalog_matches m USING (cd, content_id)
), counted AS (
    SELECT m.cd, m.content_id, m.tier,
        count(DISTINCT dw_p_id) FILTER (NOT of_match OR v.content_id = m.content_id) AS active,
        count(DISTINCT dw_p_id) FILTER (v.content_id = m.content_id) AS viewers,
        count(DISTINCT dw_d_id) FILTER (v.content_id = m.content_id) AS devices
    FROM (SELECT cd, content_id, unnest(['free', 'sub']) AS tier FROM match_audience) m
    LEFT JOIN viewing v USING (cd, tier)
    GROUP BY ALL
)
SELECT cd, content_id, tier, if(tier = 'sub', subscribers, registered - subscribers) AS base, active, viewers, devices,
    active / nullif(base, 0) AS active_rate, viewers / nullif(active, 0) AS watch_rate,
    viewers / nullif(devices, 0) AS profiles_per_device
FROM counted LEFT JOIN active_subscribers s ON s.ds = cd LEFT JOIN registered_users r ON r.ds = cd
