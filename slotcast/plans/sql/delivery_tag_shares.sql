-- Viewer shares per match and tag token.
WITH tokens AS (
    SELECT cd, content_id, viewers, unnest(string_split(ssai_tag[7:], ':')) AS token
    FROM viewer_samples JOIN catalog_matches USING (cd, content_id)
    WHERE starts_with(ssai_tag, 'SSAI::') AND viewers > 0
), summed AS (
    SELECT cd, content_id, split_part(token, '_', 1) AS prefix, regexp_extract(token, '_(.*)', 1) AS value,
        regexp_full_match(split_part(token, '_', 1), 'C\d+') AS is_custom, sum(viewers) AS viewers
    FROM tokens WHERE token != '' GROUP BY ALL
)
SELECT *, viewers / sum(viewers) OVER (PARTITION BY cd, content_id, prefix) AS share FROM summed
