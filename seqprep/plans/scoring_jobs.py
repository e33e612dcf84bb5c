"""Jobs that score the masked test split with a supplied deterministic model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seqprep.operators.scoring import residue_model_factory, score_batches
from seqprep.plans.corpus import Corpus, masked_split


def _score(spark: SparkSession, tables_dir: str, positions: str) -> DataFrame:
    c = Corpus.open(spark, tables_dir)
    v = c.vocab
    masked = masked_split(c, "test", 0)
    return score_batches(masked, v.vocab_size, v.pad_id, residue_model_factory(v.vocab_size), 5, positions)


def score_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every selected test position scored by the closed-form residue model: label log-probability and top 5."""
    return _score(spark, tables_dir, "masked")


def score_all_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every real token of every test sample scored by the closed-form residue model."""
    return _score(spark, tables_dir, "all")
