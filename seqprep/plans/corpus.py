"""Shared stages of the corpus jobs: current cells, usable samples and their split.

The wide rows (token arrays) are shuffled once, when each cell's latest
delivery is chosen.  Everything that needs a global order or a batch view
(split rank, batch step, batch width) is computed on narrow rows keyed by
``sample_id`` and joined back to the wide rows, which are already hash
partitioned by that key, so the arrays do not move again.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqprep.functions import cells as C
from seqprep.functions.cells import MAX_LENGTH
from seqprep.operators import batching, cells, split
from seqprep.session import job_dir
from seqprep.sources.tables import read_table
from seqprep.sources.vocab import Vocab, read_vocab

SEED = 42
TEST_SIZE = "0.1"
MASK_PROB = "0.15"
# The reference training run: 8 devices, 16 samples per device and step,
# microbatch 16, 100 train and 10 evaluation batches per epoch, 10 epochs,
# evaluation every 5 epochs.
RUN_WORLD_SIZE = 8
RUN_BATCH_SIZE = 16
RUN_MICROBATCH_SIZE = 16
RUN_TRAIN_BATCHES = 100
RUN_EVAL_BATCHES = 10
RUN_EPOCHS = 10
RUN_EVAL_EVERY = 5


@dataclass
class Corpus:
    """The corpus inputs of one job run."""

    spark: SparkSession
    tables_dir: str
    vocab: Vocab
    _split: DataFrame | None = field(default=None, init=False)

    @classmethod
    def open(cls, spark: SparkSession, tables_dir: str) -> "Corpus":
        return cls(spark, tables_dir, read_vocab(spark, tables_dir))

    def raw(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, "cell_corpus")

    def current(self) -> DataFrame:
        return cells.latest_cells(self.raw())

    def samples(self, up_to: int | None = None) -> DataFrame:
        """Usable current cells as wide samples cut to the model limit.

        Hash partitioned by ``sample_id`` (the ``cell_id`` of the latest-version
        aggregate), with ``study_id`` and ``tissue`` carried along.  ``up_to``
        leaves out cells with a higher split number before anything is shuffled.
        """
        raw = self.raw()
        if up_to is not None:
            raw = raw.where(split.split_hash(SEED, F.col("cell_id")) <= up_to)
        return cells.current_samples(raw, self.vocab.vocab_size, MAX_LENGTH, ("study_id", "tissue"))

    def narrow_samples(self) -> DataFrame:
        """``(sample_id, length)`` of the usable current cells, without arrays.

        A second, column-pruned pass over the raw files: each row's usability
        and cut size are computed where it is read, and only those fixed-width
        values take part in choosing the latest delivery.  Scanning the arrays
        twice costs less than shuffling them twice.
        """
        raw = self.raw()
        ids = F.col("input_ids")
        per_row = raw.select(
            "cell_id",
            "delivered_at",
            "study_id",
            "tissue",
            C.usable(ids, F.col("length"), self.vocab.vocab_size).alias("usable"),
            F.least(F.size(ids), F.lit(MAX_LENGTH)).cast("int").alias("cut_length"),
        )
        latest = per_row.groupBy("cell_id").agg(
            F.max_by("usable", "delivered_at").alias("usable"),
            F.max_by("cut_length", "delivered_at").alias("length"),
            F.max_by("study_id", "delivered_at").alias("study_id"),
            F.max_by("tissue", "delivered_at").alias("tissue"),
        )
        return latest.where(F.col("usable")).select(F.col("cell_id").alias("sample_id"), "length", "study_id", "tissue")

    def split_plan(self, carry: tuple[str, ...] = ("length",)) -> DataFrame:
        """Narrow ``(sample_id, split, ord, length)`` rows of the exact split."""
        return split.exact_split_plan(self.narrow_samples(), TEST_SIZE, SEED, carry=carry).drop("u1")

    def saved_split(self) -> DataFrame:
        """The rows of :meth:`split_plan` with their split number ``u1``, computed once and stored in the shared folder."""
        if self._split is None:
            path = f"{job_dir(self.spark, 'split_plan')}/plan"
            split.exact_split_plan(self.narrow_samples(), TEST_SIZE, SEED, carry=("length",)).write.parquet(path)
            self._split = self.spark.read.parquet(path)
        return self._split

    def run_plan(self, limited: bool = True) -> DataFrame:
        """The reference run's batch plan on narrow rows (no epochs)."""
        limits = {"train": RUN_TRAIN_BATCHES, "test": RUN_EVAL_BATCHES} if limited else -1
        return batching.assign_batches(self.split_plan(), RUN_BATCH_SIZE, RUN_WORLD_SIZE, RUN_MICROBATCH_SIZE, limits)


def with_arrays(plan: DataFrame, samples: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Join narrow plan rows back to the samples' arrays on ``sample_id``.

    The samples are already hash partitioned by ``sample_id``, so only the
    narrow side is shuffled for this join.  The hint builds the hash table
    from the narrow rows in each partition: the arrays are neither broadcast
    nor sorted, and the per-token work after the join keeps the arrays'
    partitioning and parallelism.
    """
    return plan.hint("shuffle_hash").join(samples.select("sample_id", "input_ids", *extra), "sample_id")


def masked_split(c: Corpus, split_name: str | None = None, epoch: int = 0, p=MASK_PROB) -> DataFrame:
    """Split samples masked at ``epoch``: ``(sample_id, split, epoch, input_ids, labels, actions)``."""
    from seqprep.operators import masking

    plan, last = c.saved_split(), None
    if split_name is not None:
        plan = plan.where(F.col("split") == split_name)
    if split_name == "test":
        # the test split has the lowest split numbers, so no array of a cell above its highest one is needed
        last = plan.agg(F.coalesce(F.max("u1"), F.lit(-1))).first()[0]
    rows = with_arrays(plan, c.samples(last)).withColumn("epoch", F.lit(epoch))
    v = c.vocab
    out = masking.mask_tokens(rows, v.vocab_size, v.pad_id, v.mask_id, p, SEED, with_actions=True)
    return out.select("sample_id", "split", "epoch", "input_ids", "labels", "actions")


def selected_positions(masked: DataFrame, next_id: int | None = None) -> DataFrame:
    """One row per selected position: label, corrupted id, action and context.

    ``context_id`` is the corrupted id before the position, or -1 at
    position 0, so a label never leaks into its own context.  With ``next_id``
    there is also ``right``, the corrupted id after the position, or ``next_id`` at the end.
    """
    z = F.arrays_zip(F.col("input_ids").alias("x"), F.col("labels").alias("y"), F.col("actions").alias("a"))
    prev = F.when(F.col("pos") == 0, F.lit(-1)).otherwise(F.get(F.col("input_ids"), F.col("pos") - 1))
    ex = masked.select("sample_id", "epoch", "input_ids", F.posexplode(z).alias("pos", "z"))
    ex = ex.where(F.col("z.y") != -100)
    right = [] if next_id is None else [F.coalesce(F.get(F.col("input_ids"), F.col("pos") + 1), F.lit(next_id)).alias("right")]
    return ex.select(
        "sample_id", F.col("epoch").cast("int").alias("epoch"), F.col("pos").cast("int").alias("pos"),
        F.col("z.y").alias("label"), F.col("z.x").alias("input_id"), F.col("z.a").alias("action"), prev.cast("int").alias("context_id"),
        *right,
    )
