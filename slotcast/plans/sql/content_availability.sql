-- The languages and platforms of each match's viewers.
WITH watched AS (
    SELECT DISTINCT cd, content_id, trim(lower(language), ' ') AS language, trim(lower(platform), ' ') AS platform
    FROM watch_events JOIN catalog_matches USING (cd, content_id)
), parts AS (
    SELECT cd, content_id,
        trim(unnest(if(contains(language, '['), string_split(translate(language, '[]"', ''), ','), [language])), ' ')
            AS part,
        CASE WHEN platform LIKE '%ndroid' THEN 'android' WHEN platform = 'mb' THEN 'mobile' ELSE platform END AS device
    FROM watched
), named AS (
    SELECT *, coalesce((SELECT arg_max(meaning, length(term)) FROM lookups
                        WHERE kind = 'language' AND starts_with(part, term)), part) AS name
    FROM parts
)
SELECT cd, content_id,
    coalesce(list_sort(list(DISTINCT name) FILTER (name != '')), []) AS languages,
    coalesce(list_sort(list(DISTINCT device) FILTER (device != '')), []) AS platforms
FROM named
GROUP BY ALL
