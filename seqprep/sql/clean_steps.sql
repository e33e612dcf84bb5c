-- One clean row per (run_id, step): the highest attempt wins.
SELECT run_id, step, epoch, attempt, ts, n_samples, n_tokens, loss, lr, logged_at
FROM step_log
QUALIFY row_number() OVER (PARTITION BY run_id, step ORDER BY attempt DESC) = 1
