-- One current row per cell: the latest delivery wins (ties are exact copies).
SELECT cell_id, input_ids, length, study_id, tissue, source_file, delivered_at
FROM cell_corpus
QUALIFY row_number() OVER (PARTITION BY cell_id ORDER BY delivered_at DESC) = 1
