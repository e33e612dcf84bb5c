-- Vocabulary size and the special ids read from the dictionary.
SELECT count(*)::INTEGER AS vocab_size,
  max(CASE WHEN token = '<pad>' THEN token_id END)::INTEGER AS pad_id,
  max(CASE WHEN token = '<mask>' THEN token_id END)::INTEGER AS mask_id,
  (count(*) - 2)::INTEGER AS n_genes
FROM token_dictionary
