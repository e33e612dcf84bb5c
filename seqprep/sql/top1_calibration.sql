-- Top-1 confidence against accuracy in ten bins.
WITH p AS (SELECT DISTINCT ON (run_id, ckpt_epoch, model_copy, cell_id, mask_epoch, pos) * FROM token_predictions),
c AS (
  SELECT *, exp(top_logprobs[1]) AS conf FROM p
  WHERE len(top_logprobs) > 0 AND top_logprobs[1] IS NOT NULL AND NOT isnan(top_logprobs[1])
)
SELECT run_id, ckpt_epoch, model_copy, least(9, floor(10 * conf))::INTEGER AS bin, count(*) AS n,
  avg(conf) AS mean_conf, avg(CASE WHEN top_ids[1] = label THEN 1.0 ELSE 0.0 END) AS accuracy,
  avg(CASE WHEN top_ids[1] = label THEN 1.0 ELSE 0.0 END) - avg(conf) AS gap
FROM c GROUP BY 1, 2, 3, 4
