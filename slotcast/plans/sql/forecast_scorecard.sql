-- Actual figures beside the first and last earlier forecast.
WITH runs AS (
    SELECT c.content_id, c.match_date, r.* EXCLUDE (match_date),
        min(run_date) OVER (PARTITION BY c.content_id) AS first_run,
        max(run_date) OVER (PARTITION BY c.content_id) AS last_run
    FROM training_candidates c JOIN request_day_forecasts r USING (tournament_id, match_id)
    WHERE run_date <= c.match_date AND c.content_id IN (SELECT content_id FROM training_set_update)
), figures AS (
    SELECT content_id, source, match_date, run_date, free_viewers * factor AS free_viewers,
        sub_viewers * factor AS sub_viewers, free_minutes * factor AS free_minutes, sub_minutes * factor AS sub_minutes,
        inventory * factor::DOUBLE AS inventory, reach * factor::DOUBLE AS reach
    FROM runs, (VALUES ('dynamic', 1), ('static', 1), ('dynamic_1.3', 1.3), ('static_1.3', 1.3)) s(source, factor)
    WHERE run_date = if(source LIKE 'dynamic%', last_run, first_run)
    UNION ALL
    SELECT content_id, 'actual', match_date, NULL, match_active_free_num, match_active_sub_num,
        match_active_free_num * watch_time_per_free_per_match,
        match_active_sub_num * watch_time_per_subscriber_per_match,
        total_inventory, total_reach
    FROM training_set_update
)
SELECT *, free_viewers / nullif(sub_viewers, 0) AS viewer_ratio,
    reach * free_viewers / nullif(free_viewers + sub_viewers, 0) AS free_reach,
    reach * sub_viewers / nullif(free_viewers + sub_viewers, 0) AS sub_reach
FROM figures
