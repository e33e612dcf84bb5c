-- Occurrences, cells and mean position of every dictionary token in the usable corpus.
WITH cur AS (
  SELECT * FROM cell_corpus
  QUALIFY row_number() OVER (PARTITION BY cell_id ORDER BY delivered_at DESC) = 1
), v AS (SELECT count(*) AS V FROM token_dictionary),
samples AS (
  SELECT cell_id AS sample_id, input_ids[1:2048] AS ids
  FROM cur, v
  WHERE input_ids IS NOT NULL AND len(input_ids) > 0
    AND len(list_filter(input_ids, lambda x: x IS NULL OR x < 0 OR x >= v.V)) = 0
    AND (length IS NULL OR length = len(input_ids))
),
pos AS (SELECT sample_id, unnest(ids) AS token_id, unnest(range(0, len(ids))) AS pos FROM samples),
occ AS (SELECT token_id, count(*) AS n, count(DISTINCT sample_id) AS c, avg(pos) AS mean_pos FROM pos GROUP BY token_id)
SELECT d.token, d.token_id, coalesce(occ.n, 0)::BIGINT AS n_occurrences, coalesce(occ.c, 0)::BIGINT AS n_cells, occ.mean_pos
FROM token_dictionary d LEFT JOIN occ USING (token_id)
