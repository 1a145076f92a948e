-- Every order with its account and profile.
SELECT pid, sha256(pid)[:16] AS dw_p_id, unnest(subscriptions, recursive := true) FROM user_accounts
