-- Values and combinations that survive each coverage level.
WITH combinations AS (
    SELECT *, row_number() OVER () AS id
    FROM (SELECT city, state, location_cluster, pincode, gender, device_brand, device_model, device_network_data,
              device_platform, user_account_type, sum(inventory) AS inventory
          FROM preroll_cohort_facts GROUP BY ALL)
), cells AS (
    FROM combinations UNPIVOT INCLUDE NULLS (value FOR attribute IN (COLUMNS(* EXCLUDE (inventory, id))))
), sized AS (
    SELECT attribute, value, sum(inventory) AS inventory FROM cells GROUP BY ALL
), cut AS (
    SELECT level::INT AS level, attribute, value,
        (CASE attribute WHEN 'pincode' THEN [78, 78, 95] WHEN 'device_platform' THEN [100, 100, 100]
            ELSE [95, 97, 99] END)[level] AS percent,
        100 * (sum(inventory) OVER (one ORDER BY inventory DESC, value NULLS FIRST) - inventory)
            <= percent * sum(inventory) OVER one AS is_kept
    FROM sized, range(1, 4) r(level)
    WINDOW one AS (PARTITION BY level, attribute)
), joint AS (
    SELECT level, id, bool_and(is_kept) AS is_kept
    FROM cells JOIN cut ON cut.attribute = cells.attribute AND cut.value IS NOT DISTINCT FROM cells.value GROUP BY ALL
)
SELECT level, attribute, percent, count(*) AS total, count(*) FILTER (is_kept) AS kept FROM cut GROUP BY ALL
UNION ALL
SELECT level, 'all', NULL, count(*), count(*) FILTER (is_kept) FROM joint GROUP BY level
