-- Each tag's ranks over the full grid of a match's tags and minutes.
WITH counts AS (
    SELECT cd, content_id, ssai_tag, minute, sum(viewers) AS present FROM viewer_samples
    WHERE content_id IS NOT NULL AND minute IS NOT NULL AND ssai_tag IS NOT NULL GROUP BY ALL
), grid AS (
    SELECT *, row_number() OVER (PARTITION BY cd, content_id, minute ORDER BY coalesce(present, 0) DESC, ssai_tag)::INT
        AS place
    FROM (SELECT DISTINCT cd, content_id, ssai_tag FROM counts)
    JOIN (SELECT DISTINCT cd, content_id, minute FROM counts) USING (cd, content_id)
    LEFT JOIN counts USING (cd, content_id, ssai_tag, minute)
)
SELECT cd, content_id, ssai_tag, count(*) AS minutes, sum(present) AS viewers,
    min(place) AS best_rank, max(place) AS worst_rank, avg(place) AS mean_rank
FROM grid
GROUP BY ALL
