-- Goals and impressions per tag set and first year.
WITH ad_sets AS (
    SELECT o_orderkey, o_totalprice, coalesce(string_agg(DISTINCT p_type, '/' ORDER BY p_type), '') AS tags,
        year(min(l_shipdate))::INT AS first_year, sum(l_quantity) AS shown, sum(l_quantity * p_size) AS seconds
    FROM orders JOIN lineitem ON l_orderkey = o_orderkey JOIN part ON p_partkey = l_partkey
    WHERE o_orderstatus IS DISTINCT FROM 'P'
    GROUP BY o_orderkey, o_totalprice
)
SELECT tags, first_year, count(*) AS ad_sets, sum(coalesce(o_totalprice, 0)) AS goal,
    sum(coalesce(shown, 0)) AS impressions, sum(coalesce(seconds, 0)) AS impression_seconds
FROM ad_sets
GROUP BY ALL
