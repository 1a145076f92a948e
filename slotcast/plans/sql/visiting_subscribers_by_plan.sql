-- Viewing subscribers per day and plan.
SELECT cd, partner, billing_interval_unit, billing_frequency, count(DISTINCT dw_p_id) AS profiles
FROM daily_watch JOIN account_orders USING (dw_p_id)
WHERE is_cancel = 0 AND cd BETWEEN order_start_date AND actual_order_end_date
GROUP BY ALL
