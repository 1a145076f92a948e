-- The tags and the delivery tag in every distinct, valid segments text.
WITH documents AS (
    SELECT DISTINCT user_segments, try_cast(user_segments AS JSON) AS document FROM watch_events
    WHERE json_valid(user_segments)
)
SELECT user_segments,
    [tag ->> '$' FOR tag IN if(json_type(document) = 'ARRAY', document -> '$[*]', document -> '$.data[*]')
        IF json_type(tag) = 'VARCHAR'] AS tags,
    CASE WHEN json_type(document) = 'ARRAY' THEN [tag FOR tag IN tags IF starts_with(tag, 'SSAI::')][1]
         WHEN json_type(document, '$.ssaiTag') = 'VARCHAR' THEN document ->> 'ssaiTag' END AS delivery_tag
FROM documents
