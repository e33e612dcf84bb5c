-- Held-out loss of each original checkpoint against the training loss of the epoch it ends.
WITH p AS (
  SELECT DISTINCT ON (run_id, ckpt_epoch, model_copy, cell_id, mask_epoch, pos) * FROM token_predictions
  WHERE model_copy = 'original'
),
ev AS (
  SELECT run_id, ckpt_epoch, avg(-label_logprob) FILTER (WHERE label_logprob IS NOT NULL AND NOT isnan(label_logprob)) AS eval_loss
  FROM p GROUP BY run_id, ckpt_epoch
),
clean AS (
  SELECT * FROM step_log
  QUALIFY row_number() OVER (PARTITION BY run_id, step ORDER BY attempt DESC) = 1
),
tr AS (
  SELECT run_id, epoch + 1 AS ckpt_epoch, avg(loss) FILTER (WHERE loss IS NOT NULL AND NOT isnan(loss)) AS train_loss
  FROM clean GROUP BY run_id, epoch
)
SELECT ev.run_id, ev.ckpt_epoch, eval_loss, train_loss, eval_loss - train_loss AS gap
FROM ev LEFT JOIN tr ON ev.run_id = tr.run_id AND ev.ckpt_epoch = tr.ckpt_epoch
