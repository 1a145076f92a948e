-- The source's figures, which every format must reproduce.
SELECT file_format, cd, count(*) AS row_count, count(DISTINCT dw_p_id) AS profiles,
    count(*) FILTER (subscription_status IS NULL) AS null_status,
    count(*) FILTER (subscription_status = '') AS empty_status,
    sum(coalesce(length(cms_genre), 0))::BIGINT AS genre_chars, sum(coalesce(watch_time, 0)) AS watch_time
FROM daily_watch, unnest(['parquet', 'parquet_gzip', 'orc', 'orc_positional', 'json', 'csv', 'csv_gzip']) f(file_format)
GROUP BY ALL
