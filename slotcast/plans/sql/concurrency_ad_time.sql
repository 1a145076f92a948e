-- Ad time per delivery tag from samples inside breaks.
SELECT cd, content_id, ssai_tag, count(*) AS samples, 60 * sum(viewers) AS ad_time
FROM viewer_samples JOIN catalog_matches USING (cd, content_id) JOIN playout_breaks USING (cd, content_id)
WHERE platform = 'android' AND language = lower(content_language)
  AND epoch(sample_time) BETWEEN break_start AND break_end
GROUP BY ALL
