-- Scaled volume per combination of four tags.
SELECT s.ad_placement, g.tag AS gender, a.tag AS age_bucket, i.tag AS interest, 300 * sum(break_num)::BIGINT AS breaks,
    300 * sum(coalesce(slots, 0))::BIGINT AS slots, 300 * count(DISTINCT user_key) AS users
FROM compact_vod_sample s, unnest(string_split(s.gender, ',')) g(tag), unnest(string_split(s.age_bucket, ',')) a(tag),
    unnest(string_split(s.ibt, ',')) i(tag)
GROUP BY ALL
