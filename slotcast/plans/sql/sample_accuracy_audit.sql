-- Each sample against the full log.
SELECT ad_placement, modulus, count(*) AS true_rows, count(DISTINCT adv_id) AS true_users,
    count(*) FILTER (user_hash % modulus = 1) AS sample_rows,
    count(DISTINCT adv_id) FILTER (user_hash % modulus = 1) AS sample_users,
    modulus * sample_rows / true_rows - 1 AS row_error, modulus * sample_users / true_users - 1 AS user_error
FROM sold_requests, (VALUES (4), (100), (300)) m(modulus)
GROUP BY ad_placement, modulus
