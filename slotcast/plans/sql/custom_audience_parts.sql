-- Each custom audience's part of cricket viewing.
SELECT coalesce(segments, '') AS custom_cohort,
    coalesce(sum(watch_time) / nullif(sum(sum(watch_time)) OVER (), 0), 0) AS time_part,
    coalesce(sum(reach) / nullif(sum(sum(reach)) OVER (), 0), 0) AS reach_part
FROM custom_audience_usage
WHERE is_cricket IS NOT FALSE
GROUP BY custom_cohort
