-- Rolling samples per second over 500 steps and time remaining at every clean step.
WITH clean AS (
  SELECT * FROM step_log
  QUALIFY row_number() OVER (PARTITION BY run_id, step ORDER BY attempt DESC) = 1
),
k AS (
  SELECT run_id, step, ts, n_samples,
    row_number() OVER w AS rn,
    sum(n_samples) OVER (w ROWS BETWEEN 499 PRECEDING AND CURRENT ROW) AS win,
    lag(ts, 500) OVER w AS ts_back,
    first_value(ts) OVER w AS ts_0
  FROM clean WINDOW w AS (PARTITION BY run_id ORDER BY step)
),
tot AS (
  SELECT c.run_id, (r.max_epochs * count(*) FILTER (WHERE c.epoch = 0))::BIGINT AS total_steps
  FROM clean c LEFT JOIN training_runs r USING (run_id) GROUP BY c.run_id, r.max_epochs
)
SELECT run_id, step, ts,
  CASE WHEN rn - 1 >= 500 AND epoch_us(ts) > epoch_us(ts_back) THEN win / ((epoch_us(ts) - epoch_us(ts_back)) / 1e6) END AS samples_per_sec,
  total_steps,
  CASE WHEN rn = 1 OR total_steps IS NULL THEN NULL
       ELSE greatest((total_steps - step - 1) * ((epoch_us(ts) - epoch_us(ts_0)) / 1e6) / (rn - 1), 0.0) END AS eta_sec
FROM k JOIN tot USING (run_id)
