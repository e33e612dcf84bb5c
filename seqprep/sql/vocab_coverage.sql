-- Ids in current cells outside the dictionary, and special ids inside cells.
WITH cur AS (
  SELECT * FROM cell_corpus
  QUALIFY row_number() OVER (PARTITION BY cell_id ORDER BY delivered_at DESC) = 1
), ids AS (SELECT cell_id, unnest(input_ids) AS id FROM cur WHERE input_ids IS NOT NULL),
specials AS (SELECT token_id FROM token_dictionary WHERE token IN ('<pad>', '<mask>'))
SELECT ids.id::INTEGER AS id,
  CASE WHEN ids.id IN (SELECT token_id FROM specials) THEN 'special' ELSE 'unknown' END AS kind,
  count(*) AS n_occurrences, count(DISTINCT cell_id) AS n_cells
FROM ids
WHERE ids.id IS NOT NULL
  AND (ids.id NOT IN (SELECT token_id FROM token_dictionary) OR ids.id IN (SELECT token_id FROM specials))
GROUP BY ids.id
