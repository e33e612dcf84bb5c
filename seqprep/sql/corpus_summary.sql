-- One row over the delivered corpus.
WITH v AS (SELECT count(*) AS V FROM token_dictionary),
cur AS (
  SELECT * FROM cell_corpus
  QUALIFY row_number() OVER (PARTITION BY cell_id ORDER BY delivered_at DESC) = 1
),
versions AS (SELECT cell_id, count(DISTINCT delivered_at) AS nv FROM cell_corpus GROUP BY cell_id)
SELECT
  (SELECT count(*) FROM cell_corpus) AS n_rows,
  (SELECT count(*) FROM cell_corpus) - (SELECT count(*) FROM (SELECT DISTINCT cell_id, delivered_at FROM cell_corpus)) AS n_exact_repeats,
  (SELECT count(*) FROM versions) AS n_cells,
  (SELECT count(*) FROM versions WHERE nv > 1) AS n_redelivered,
  (SELECT count(*) FROM cur, v WHERE input_ids IS NOT NULL AND len(input_ids) > 0
     AND len(list_filter(input_ids, lambda x: x IS NULL OR x < 0 OR x >= v.V)) = 0
     AND (length IS NULL OR length = len(input_ids))) AS n_usable,
  (SELECT coalesce(sum(coalesce(len(input_ids), 0)), 0)::BIGINT FROM cur) AS n_current_tokens,
  (SELECT min(len(input_ids))::INTEGER FROM cur) AS min_length,
  (SELECT max(len(input_ids))::INTEGER FROM cur) AS max_length,
  (SELECT avg(len(input_ids)) FROM cur) AS avg_length,
  (SELECT count(DISTINCT study_id) FROM cell_corpus) AS n_studies
