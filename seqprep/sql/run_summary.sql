-- One line per training run over its clean and raw step rows.
WITH clean AS (
  SELECT * FROM step_log
  QUALIFY row_number() OVER (PARTITION BY run_id, step ORDER BY attempt DESC) = 1
),
c AS (
  SELECT run_id, count(*) AS n_steps, max(step) AS last_step, sum(n_samples) AS n_samples, sum(n_tokens) AS n_tokens,
    arg_max(loss, step) FILTER (WHERE loss IS NOT NULL AND NOT isnan(loss)) AS final_loss
  FROM clean GROUP BY run_id
),
r AS (
  SELECT run_id, (epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6 AS wall_sec, count(DISTINCT attempt) - 1 AS n_restarts
  FROM step_log GROUP BY run_id
)
SELECT t.run_id, t.run_name, t.status, coalesce(c.n_steps, 0)::BIGINT AS n_steps, c.last_step,
  coalesce(c.n_samples, 0)::BIGINT AS n_samples, coalesce(c.n_tokens, 0)::BIGINT AS n_tokens,
  r.wall_sec, r.wall_sec * t.world_size / 3600.0 AS device_hours,
  coalesce(r.n_restarts, 0)::INTEGER AS n_restarts, c.final_loss
FROM training_runs t LEFT JOIN c USING (run_id) LEFT JOIN r USING (run_id)
