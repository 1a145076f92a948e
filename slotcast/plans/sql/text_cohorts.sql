-- The cohort, possibly empty, of every segments text of the watch and request logs.
WITH tagged AS (
    SELECT 'event' AS origin, user_segments AS text, tags FROM segment_tags
    UNION
    SELECT 'ad_request', user_segment, [coalesce(codes[tag], tag) FOR tag IN string_split(user_segment, ',')]
    FROM ad_requests, (SELECT map(list(term), list(meaning)) AS codes FROM lookups WHERE kind = 'tag_code')
)
SELECT origin, text, coalesce(array_to_string(list_sort(list_distinct([
    tag FOR tag IN tags
    IF list_contains(prices, tag) OR regexp_matches(tag, '^(NCCS_|CITY_|STATE_|FMD00|MMD00|P_|R_F|R_M)|_MALE_|_FEMALE_')
])), '|'), '') AS cohort
FROM tagged, (SELECT list(term) AS prices FROM lookups WHERE kind = 'price_tag')
