-- Every day of the logs' span.
SELECT unnest(generate_series(DATE '2023-01-01', DATE '2024-06-30', INTERVAL 1 DAY))::DATE AS ds
