-- Usable cells and test share per cleaned tissue label.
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
, clean AS (
  SELECT *, nullif(replace(lower(regexp_replace(tissue, '^\s+|\s+$', '', 'g')), '_', ' '), '') AS t FROM split
)
SELECT t AS tissue, count(*) AS n_cells, count(*) FILTER (WHERE split = 'test') AS n_test,
  (count(*) FILTER (WHERE split = 'test'))::DOUBLE / count(*) AS test_share, sum(length)::BIGINT AS n_tokens
FROM clean GROUP BY t
