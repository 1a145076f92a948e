-- Watch time and reach per combination of booked audiences.
WITH listed AS (
    SELECT fetch_id, generate_subscripts(audiences, 1) AS place, unnest(audiences) AS audience
    FROM (SELECT fetch_id, (request -> '$.customAudiences[*]') || (request -> '$.customAudienceResponses[*]')
        AS audiences
          FROM booking_documents)
), requested AS (
    SELECT audience ->> 'segmentName' AS name, audience ->> 'customCohort' AS code FROM listed
    WHERE name IS NOT NULL AND code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY fetch_id DESC, place DESC) = 1
), members AS (
    SELECT DISTINCT dw_d_id, tag_type FROM segment_members WHERE segment IN (SELECT name FROM requested)
), devices AS (
    SELECT dw_d_id, coalesce(string_agg(code, '|' ORDER BY name), '') AS segments
    FROM members LEFT JOIN requested ON name = tag_type GROUP BY dw_d_id
)
SELECT contains(lower(cms_genre), 'cricket') AS is_cricket, segments,
    sum(if(watch_time < 86400, watch_time, 0)) AS watch_time, count(DISTINCT dw_d_id) AS reach
FROM daily_watch LEFT JOIN devices USING (dw_d_id)
WHERE EXISTS (FROM members)
  AND cd IN (SELECT DISTINCT cd FROM catalog_matches WHERE cd < DATE '2024-07-01' ORDER BY cd DESC LIMIT 5)
GROUP BY ALL
UNION ALL
SELECT true, '', 1, 1 WHERE NOT EXISTS (FROM members)
