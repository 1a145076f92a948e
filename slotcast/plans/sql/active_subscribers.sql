-- Accounts with a running order per day.
SELECT ds, count(DISTINCT pid) AS subscribers
FROM history_days LEFT JOIN account_orders ON ds BETWEEN order_start_date AND actual_order_end_date
GROUP BY ds
