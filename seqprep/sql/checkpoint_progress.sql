-- Loss and accuracy at epoch 5 and 10 over the positions both checkpoints scored.
WITH p AS (
  SELECT DISTINCT ON (run_id, ckpt_epoch, model_copy, cell_id, mask_epoch, pos) * FROM token_predictions
  WHERE model_copy = 'original' AND label_logprob IS NOT NULL AND NOT isnan(label_logprob)
),
j AS (
  SELECT a.run_id, -a.label_logprob AS l5, -b.label_logprob AS l10,
    CASE WHEN a.top_ids[1] = a.label THEN 1.0 ELSE 0.0 END AS h5,
    CASE WHEN b.top_ids[1] = b.label THEN 1.0 ELSE 0.0 END AS h10
  FROM p a JOIN p b ON a.run_id = b.run_id AND a.cell_id = b.cell_id AND a.mask_epoch = b.mask_epoch AND a.pos = b.pos
  WHERE a.ckpt_epoch = 5 AND b.ckpt_epoch = 10
)
SELECT run_id, count(*) AS n_common, avg(l5) AS loss_5, avg(l10) AS loss_10, avg(l10) - avg(l5) AS delta,
  avg(h5) AS acc_5, avg(h10) AS acc_10
FROM j GROUP BY run_id
