-- Held-out prediction quality per source study of the scored cells.
WITH p AS (
  SELECT DISTINCT ON (run_id, ckpt_epoch, model_copy, cell_id, mask_epoch, pos) * FROM token_predictions
  WHERE model_copy = 'original'
),
study AS (SELECT cell_id, arg_max(study_id, delivered_at) AS study_id FROM cell_corpus GROUP BY cell_id)
SELECT ckpt_epoch, study_id, count(DISTINCT cell_id) AS n_cells, count(*) AS n,
  avg(CASE WHEN top_ids[1] = label THEN 1.0 ELSE 0.0 END) AS top1_accuracy,
  avg(CASE WHEN list_contains(top_ids, label) THEN 1.0 ELSE 0.0 END) AS top5_accuracy,
  avg(-label_logprob) FILTER (WHERE label_logprob IS NOT NULL AND NOT isnan(label_logprob)) AS mean_nll
FROM p JOIN study USING (cell_id) GROUP BY ckpt_epoch, study_id
