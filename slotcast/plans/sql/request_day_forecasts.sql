-- Each booking's forecast on every day on which it was requested.
WITH last_of_day AS (
    SELECT fetch_id, entry FROM booking_history
    QUALIFY row_number() OVER (
        PARTITION BY tournament_id, match_id, request_date ORDER BY fetch_id DESC, entry DESC) = 1
)
SELECT *, request_date AS run_date FROM requested_match_totals JOIN last_of_day USING (fetch_id, entry)
