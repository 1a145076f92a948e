-- Runs that more than doubled or halved the inventory.
SELECT new.tournament_id, new.match_id, new.run_date, old.run_date AS previous_run_date, new.match_date,
    old.inventory AS old_inventory, new.inventory AS new_inventory, new.inventory / nullif(old.inventory, 0) AS ratio
FROM request_day_forecasts new
ASOF JOIN request_day_forecasts old
    ON new.tournament_id = old.tournament_id AND new.match_id = old.match_id AND new.run_date > old.run_date
WHERE ratio > 2 OR ratio < 0.5
