-- Clean steps longer than ten times their run's median step duration.
WITH clean AS (
  SELECT * FROM step_log
  QUALIFY row_number() OVER (PARTITION BY run_id, step ORDER BY attempt DESC) = 1
),
d AS (
  SELECT a.run_id, a.step, a.epoch, (epoch_us(a.ts) - epoch_us(b.ts)) / 1e6 AS duration_sec
  FROM clean a JOIN clean b ON a.run_id = b.run_id AND b.step = a.step - 1 AND b.attempt = a.attempt
  WHERE epoch_us(a.ts) > epoch_us(b.ts)
),
m AS (SELECT run_id, quantile_cont(duration_sec, 0.5) AS median_sec FROM d GROUP BY run_id)
SELECT run_id, step, epoch, duration_sec, median_sec, duration_sec / median_sec AS ratio
FROM d JOIN m USING (run_id) WHERE duration_sec > 10 * median_sec
