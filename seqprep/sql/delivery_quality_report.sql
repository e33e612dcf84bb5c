-- Per delivered file: rows, repeats, superseded rows and rows by first problem.
WITH v AS (SELECT count(*) AS V FROM token_dictionary),
rows AS (
  SELECT source_file, cell_id, delivered_at,
    CASE WHEN input_ids IS NULL THEN 'null_input'
         WHEN len(input_ids) = 0 THEN 'empty'
         WHEN length IS NOT NULL AND length <> len(input_ids) THEN 'length_mismatch'
         WHEN len(input_ids) > 2048 THEN 'too_long'
         WHEN len(list_filter(input_ids, lambda x: x IS NULL OR x < 0 OR x >= v.V)) > 0 THEN 'bad_token'
    END AS problem
  FROM cell_corpus, v
),
d AS (SELECT source_file, cell_id, delivered_at, problem, count(*) AS copies FROM rows GROUP BY ALL),
latest AS (SELECT cell_id, max(delivered_at) AS latest FROM cell_corpus GROUP BY cell_id)
SELECT source_file, sum(copies)::BIGINT AS n_rows, sum(copies - 1)::BIGINT AS n_repeats,
  count(*) FILTER (WHERE delivered_at < latest) AS n_superseded,
  count(*) FILTER (WHERE problem = 'null_input') AS n_null_input,
  count(*) FILTER (WHERE problem = 'empty') AS n_empty,
  count(*) FILTER (WHERE problem = 'length_mismatch') AS n_length_mismatch,
  count(*) FILTER (WHERE problem = 'too_long') AS n_too_long,
  count(*) FILTER (WHERE problem = 'bad_token') AS n_bad_token,
  min(delivered_at) AS first_delivered, max(delivered_at) AS last_delivered
FROM d JOIN latest USING (cell_id) GROUP BY source_file
