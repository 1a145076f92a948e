-- The newest version of every booking on the run date.
WITH newest AS (
    SELECT tournament_id, match_id, * EXCLUDE (tournament_id, match_id, entry)
    FROM booking_history
    WHERE request_date <= DATE '2024-07-01'
    QUALIFY row_number() OVER (
        PARTITION BY tournament_id, match_id ORDER BY request_date DESC, fetch_id DESC, entry DESC) = 1
)
SELECT *, request_date < DATE '2024-07-01' AS from_old_request, match_date < DATE '2024-07-01' AS finished,
    NOT finished AND (NOT from_old_request OR EXISTS (FROM newest WHERE match_date = DATE '2024-06-30'))
        AS should_update
FROM newest
