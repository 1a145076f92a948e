-- The forecast of each unfinished booking's newest version.
WITH newest AS (
    SELECT fetch_id, entry FROM booking_history WHERE request_date <= DATE '2024-07-01'
    QUALIFY row_number() OVER (
        PARTITION BY tournament_id, match_id ORDER BY request_date DESC, fetch_id DESC, entry DESC) = 1
)
SELECT * FROM requested_match_totals JOIN newest USING (fetch_id, entry) WHERE match_date >= DATE '2024-07-01'
