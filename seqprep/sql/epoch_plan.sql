-- Steps, samples and global step range per split and epoch of the ten-epoch run.
WITH cur AS (
  SELECT * FROM cell_corpus
  QUALIFY row_number() OVER (PARTITION BY cell_id ORDER BY delivered_at DESC) = 1
), v AS (SELECT count(*) AS V FROM token_dictionary),
samples AS (
  SELECT cell_id AS sample_id, least(len(input_ids), 2048)::INTEGER AS length, study_id, tissue
  FROM cur, v
  WHERE input_ids IS NOT NULL AND len(input_ids) > 0
    AND len(list_filter(input_ids, lambda x: x IS NULL OR x < 0 OR x >= v.V)) = 0
    AND (length IS NULL OR length = len(input_ids))
),
hashed AS (
  SELECT *, ('0x' || substr(md5('42:split:' || sample_id::VARCHAR), 1, 8))::BIGINT AS u1 FROM samples
),
ranked AS (
  SELECT *, row_number() OVER (ORDER BY u1, sample_id) AS rn, count(*) OVER () AS n FROM hashed
),
split AS (
  SELECT sample_id, length, study_id, tissue,
    CASE WHEN rn <= (n + 9) // 10 THEN 'test' ELSE 'train' END AS split,
    (CASE WHEN rn <= (n + 9) // 10 THEN rn - 1 ELSE rn - 1 - (n + 9) // 10 END)::BIGINT AS ord
  FROM ranked
)
, plan AS (
  SELECT split, (ord // 8) // 16 AS step FROM split
  WHERE (split = 'train' AND (ord // 8) // 16 < 100) OR (split = 'test' AND (ord // 8) // 16 < 10)
),
per_split AS (SELECT split, count(DISTINCT step) AS n_steps, count(*) AS n_samples FROM plan GROUP BY split),
epochs AS (SELECT unnest(range(0, 10)) AS epoch)
SELECT split, epoch::INTEGER AS epoch, n_steps, n_samples, (epoch * n_steps)::BIGINT AS first_global_step,
  (epoch * n_steps + n_steps - 1)::BIGINT AS last_global_step
FROM per_split, epochs WHERE split = 'train' OR (epoch + 1) % 5 = 0
