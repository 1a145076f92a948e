-- The newest version of every booking.
SELECT tournament_id, match_id, fetch_id, request_date, match_date, stage, team1, team2, break_seconds
FROM booking_history
QUALIFY row_number() OVER (PARTITION BY tournament_id, match_id ORDER BY request_date DESC, fetch_id DESC,
    entry DESC) = 1
