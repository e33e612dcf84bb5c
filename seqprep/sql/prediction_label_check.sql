-- Do scored positions exist in the current corpus, and do their labels match it?
WITH cur AS (
  SELECT * FROM cell_corpus
  QUALIFY row_number() OVER (PARTITION BY cell_id ORDER BY delivered_at DESC) = 1
),
p AS (SELECT DISTINCT cell_id, mask_epoch, pos, label FROM token_predictions),
j AS (
  SELECT p.*, cur.cell_id IS NOT NULL AS has_cell, cur.input_ids,
    CASE WHEN p.pos >= 0 AND p.pos < len(cur.input_ids) THEN cur.input_ids[p.pos + 1] END AS corpus_id
  FROM p LEFT JOIN cur USING (cell_id)
)
SELECT cell_id, mask_epoch, pos, label, corpus_id,
  CASE WHEN NOT has_cell THEN 'no_cell'
       WHEN input_ids IS NULL OR len(input_ids) <= pos OR corpus_id IS NULL THEN 'no_position'
       WHEN corpus_id <> label THEN 'mismatch' ELSE 'ok' END AS status
FROM j
