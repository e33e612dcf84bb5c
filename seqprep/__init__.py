"""seqprep: Spark jobs that prepare, batch, mask and score masked-token training data.

The corpus is a table of cells, each a list of gene token ids in expression-rank
order.  Every job is a plain DataFrame transformation, so results never depend
on how the data is partitioned, and every random draw is a keyed hash, so task
retries and reruns reproduce the same rows.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
