-- Prediction quality by position bucket of 256 and checkpoint, original models.
WITH p AS (
  SELECT DISTINCT ON (run_id, ckpt_epoch, model_copy, cell_id, mask_epoch, pos) * FROM token_predictions
  WHERE model_copy = 'original'
)
SELECT ckpt_epoch, (pos // 256)::INTEGER AS bucket, count(*) AS n,
  avg(CASE WHEN top_ids[1] = label THEN 1.0 ELSE 0.0 END) AS top1_accuracy,
  avg(CASE WHEN list_contains(top_ids, label) THEN 1.0 ELSE 0.0 END) AS top5_accuracy,
  avg(-label_logprob) FILTER (WHERE label_logprob IS NOT NULL AND NOT isnan(label_logprob)) AS mean_nll
FROM p GROUP BY 1, 2
