-- Daily viewing rows with their tier, null without a status.
SELECT *, CASE lower(subscription_status) IN ('active', 'cancelled', 'graceperiod')
    WHEN true THEN 'sub' WHEN false THEN 'free' END AS tier
FROM daily_watch
