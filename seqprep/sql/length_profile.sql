-- Samples and tokens by length bucket of 256 over current cells cut to 2,048 ids.
WITH cur AS (
  SELECT * FROM cell_corpus
  QUALIFY row_number() OVER (PARTITION BY cell_id ORDER BY delivered_at DESC) = 1
), sizes AS (SELECT least(len(input_ids), 2048) AS size FROM cur WHERE input_ids IS NOT NULL)
SELECT (size // 256)::INTEGER AS bucket, count(*) AS n_samples, sum(size)::BIGINT AS n_tokens,
  min(size)::INTEGER AS min_length, max(size)::INTEGER AS max_length
FROM sizes GROUP BY 1
