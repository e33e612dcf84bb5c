-- Training loss and learning rate per run and epoch over clean steps.
WITH clean AS (
  SELECT * FROM step_log
  QUALIFY row_number() OVER (PARTITION BY run_id, step ORDER BY attempt DESC) = 1
)
SELECT run_id, epoch, count(*) AS n_steps,
  count(*) FILTER (WHERE loss IS NOT NULL AND NOT isnan(loss)) AS n_loss,
  avg(loss) FILTER (WHERE loss IS NOT NULL AND NOT isnan(loss)) AS mean_loss,
  min(loss) FILTER (WHERE loss IS NOT NULL AND NOT isnan(loss)) AS min_loss,
  max(loss) FILTER (WHERE loss IS NOT NULL AND NOT isnan(loss)) AS max_loss,
  avg(lr) AS mean_lr
FROM clean GROUP BY run_id, epoch
