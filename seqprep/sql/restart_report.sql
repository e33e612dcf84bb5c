-- Each automatic resume: where the run stopped and restarted, steps run twice, pause length.
WITH d AS (SELECT DISTINCT ON (run_id, step, attempt) * FROM step_log),
a AS (
  SELECT run_id, attempt, max(step) AS max_step, min(step) AS min_step, arg_min(epoch, step) AS min_epoch,
    min(ts) AS first_ts, max(ts) AS last_ts
  FROM d GROUP BY run_id, attempt
),
l AS (
  SELECT *, lag(max_step) OVER (PARTITION BY run_id ORDER BY attempt) AS stop_step,
    lag(last_ts) OVER (PARTITION BY run_id ORDER BY attempt) AS prev_last
  FROM a
)
SELECT run_id, attempt, stop_step, min_step AS resume_step, min_epoch AS resume_epoch,
  greatest(stop_step - min_step + 1, 0)::BIGINT AS repeated_steps,
  (epoch_us(first_ts) - epoch_us(prev_last)) / 1e6 AS gap_sec
FROM l WHERE attempt > 0
