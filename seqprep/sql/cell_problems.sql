-- First problem of each current cell, in order: null_input, empty, length_mismatch, too_long, bad_token.
WITH cur AS (
  SELECT * FROM cell_corpus
  QUALIFY row_number() OVER (PARTITION BY cell_id ORDER BY delivered_at DESC) = 1
), v AS (SELECT count(*) AS V FROM token_dictionary)
SELECT cell_id, study_id, source_file, len(input_ids)::INTEGER AS n_ids, length,
  CASE WHEN input_ids IS NULL THEN 'null_input'
       WHEN len(input_ids) = 0 THEN 'empty'
       WHEN length IS NOT NULL AND length <> len(input_ids) THEN 'length_mismatch'
       WHEN len(input_ids) > 2048 THEN 'too_long'
       WHEN len(list_filter(input_ids, lambda x: x IS NULL OR x < 0 OR x >= v.V)) > 0 THEN 'bad_token'
  END AS problem
FROM cur, v
