-- Samples and tokens per second by device count and batch size over defined step durations.
WITH clean AS (
  SELECT * FROM step_log
  QUALIFY row_number() OVER (PARTITION BY run_id, step ORDER BY attempt DESC) = 1
),
d AS (
  SELECT a.run_id, a.n_samples, a.n_tokens, (epoch_us(a.ts) - epoch_us(b.ts)) / 1e6 AS dur
  FROM clean a JOIN clean b ON a.run_id = b.run_id AND b.step = a.step - 1 AND b.attempt = a.attempt
  WHERE epoch_us(a.ts) > epoch_us(b.ts)
)
SELECT t.world_size, t.batch_size, count(DISTINCT d.run_id) AS n_runs, count(*) AS n_steps,
  sum(n_samples) / sum(dur) AS samples_per_sec, sum(n_tokens) / sum(dur) AS tokens_per_sec,
  sum(n_samples) / sum(dur) / t.world_size AS samples_per_device_sec
FROM d JOIN training_runs t USING (run_id) GROUP BY t.world_size, t.batch_size
