-- Requests with a valid advertising id, and its hash.
SELECT *, ('0x' || md5(adv_id)[:15])::BIGINT AS user_hash
FROM ad_requests
WHERE adv_id != '00000000-0000-0000-0000-000000000000'
