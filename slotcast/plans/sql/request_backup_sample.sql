-- A quarter of the users' requests.
SELECT cd, hr, adv_id, user_hash, request_id, break_id, ad_placement, content_id
FROM hashed_requests
WHERE user_hash % 4 = 1
