-- Inventory and reach of upcoming matches.
SELECT tournament_id, match_id, request_id, season_name, match_date, free_viewers, sub_viewers, free_minutes,
    sub_minutes, concurrency, inventory, reach, preroll_inventory
FROM upcoming_match_totals
