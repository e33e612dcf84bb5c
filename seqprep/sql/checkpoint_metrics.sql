-- Masked-token loss, perplexity and accuracy per checkpoint and model copy.
WITH p AS (SELECT DISTINCT ON (run_id, ckpt_epoch, model_copy, cell_id, mask_epoch, pos) * FROM token_predictions)
SELECT run_id, ckpt_epoch, model_copy, count(*) AS n_masked,
  count(*) FILTER (WHERE label_logprob IS NOT NULL AND NOT isnan(label_logprob)) AS n_scored,
  avg(-label_logprob) FILTER (WHERE label_logprob IS NOT NULL AND NOT isnan(label_logprob)) AS loss,
  exp(avg(-label_logprob) FILTER (WHERE label_logprob IS NOT NULL AND NOT isnan(label_logprob))) AS perplexity,
  avg(CASE WHEN top_ids[1] = label THEN 1.0 ELSE 0.0 END) AS top1_accuracy,
  avg(CASE WHEN list_contains(top_ids, label) THEN 1.0 ELSE 0.0 END) AS top5_accuracy
FROM p GROUP BY run_id, ckpt_epoch, model_copy
