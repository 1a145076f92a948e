-- The request bodies that are JSON.
SELECT fetch_id, cd, try_cast(body AS JSON) AS request
FROM booking_requests
WHERE json_valid(body)
