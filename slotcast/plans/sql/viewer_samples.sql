-- Concurrency samples with a readable count.
SELECT *, try_cast(no_user AS DOUBLE) AS viewers, floor(epoch(sample_time) / 60)::BIGINT AS minute
FROM live_concurrency
WHERE regexp_full_match(no_user, '-?\d+(\.\d+)?')
