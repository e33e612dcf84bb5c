-- Cells delivered more than once: versions, first and last size, whether content changed.
WITH v AS (SELECT DISTINCT ON (cell_id, delivered_at) cell_id, delivered_at, input_ids FROM cell_corpus),
g AS (
  SELECT cell_id, count(*) AS n_versions, min(delivered_at) AS first_delivered, max(delivered_at) AS last_delivered,
    arg_min(input_ids, delivered_at) AS first_ids, arg_max(input_ids, delivered_at) AS last_ids
  FROM v GROUP BY cell_id HAVING count(*) > 1
)
SELECT cell_id, n_versions::INTEGER AS n_versions, first_delivered, last_delivered,
  len(first_ids)::INTEGER AS first_size, len(last_ids)::INTEGER AS last_size,
  NOT (first_ids IS NOT DISTINCT FROM last_ids) AS content_changed
FROM g
