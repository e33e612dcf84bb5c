-- Current cells with an array, cut to 2,048 ids; a cut or length-less sample takes the kept size.
WITH cur AS (
  SELECT * FROM cell_corpus
  QUALIFY row_number() OVER (PARTITION BY cell_id ORDER BY delivered_at DESC) = 1
)
SELECT cell_id AS sample_id, input_ids[1:2048] AS input_ids,
  CASE WHEN len(input_ids) <= 2048 AND length IS NOT NULL THEN length
       ELSE len(input_ids[1:2048])::INTEGER END AS length
FROM cur WHERE input_ids IS NOT NULL
