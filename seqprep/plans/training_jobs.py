"""Jobs that turn the corpus into shards and the reference run's training batches.

The run: 8 devices, 16 samples per device and step, 100 train and 10
evaluation steps per epoch, 10 epochs, evaluation in epochs 4 and 9.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqprep.operators import batching, cells, masking
from seqprep.operators.split import exact_split_plan
from seqprep.plans.corpus import (
    MASK_PROB, RUN_BATCH_SIZE, RUN_EPOCHS, RUN_EVAL_BATCHES, RUN_EVAL_EVERY, RUN_MICROBATCH_SIZE,
    RUN_TRAIN_BATCHES, RUN_WORLD_SIZE, SEED, TEST_SIZE, Corpus, with_arrays,
)
from seqprep.session import job_dir
from seqprep.sources import shards as SH
from seqprep.sources.arrow_ipc import scan_arrow_corpus
from seqprep.sources.tables import read_table
from seqprep.sources.vocab import read_vocab

ROWS_PER_SHARD = 10_000
RESUME_EPOCH = 5
STEPS_PER_FILE = 100


def build_shards_at(c: Corpus, path: str, overwrite: bool = False) -> DataFrame:
    """Split the current usable cells, write them as shards, return the manifest."""
    rows = with_arrays(c.split_plan(), c.samples())
    v = cells.validate_samples(c.current(), c.vocab.vocab_size)
    usable = F.col("problem").isNull() | (
        (F.col("problem") == "too_long") & ~F.exists("input_ids", lambda x: x.isNull() | (x < 0) | (x >= c.vocab.vocab_size))
    )
    quarantine = v.where(~usable)
    return SH.write_shards(rows, path, ROWS_PER_SHARD, overwrite, quarantine)


def build_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seeded 90/10 split of the current corpus written as zstd shards; returns the manifest."""
    c = Corpus.open(spark, tables_dir)
    return build_shards_at(c, f"{job_dir(spark, 'build_shards')}/out")


def scan_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The test split read back from freshly written shards, in order."""
    c = Corpus.open(spark, tables_dir)
    path = f"{job_dir(spark, 'scan_shards')}/out"
    build_shards_at(c, path)
    return SH.scan_shards(spark, path, "test")


def convert_dataset_folder(spark: SparkSession, folder: str, path: str, rows_per_shard: int = ROWS_PER_SHARD) -> DataFrame:
    """Split a saved dataset folder 90/10 into shards under ``path``; return the manifest.

    Every stored row becomes a sample, repeats and unusable rows included.
    """
    rows = scan_arrow_corpus(spark, folder)
    plan = exact_split_plan(rows, TEST_SIZE, SEED).drop("u1")
    return SH.write_shards(with_arrays(plan, rows, ("length",)), path, rows_per_shard)


@dataclass(frozen=True)
class RunSettings:
    """How a training run batches, repeats and masks its samples."""

    batch_size: int = RUN_BATCH_SIZE
    world_size: int = RUN_WORLD_SIZE
    microbatch_size: int | None = RUN_MICROBATCH_SIZE
    train_batches: int = RUN_TRAIN_BATCHES  # steps per epoch; -1 means the whole split
    eval_batches: int = RUN_EVAL_BATCHES
    epochs: int = RUN_EPOCHS
    eval_every: int = RUN_EVAL_EVERY
    mask_prob: str = MASK_PROB
    seed: int = SEED

    @classmethod
    def of_run(cls, run) -> "RunSettings":
        """The settings of a ``training_runs`` row; no limit on steps where it has none."""
        def steps(n):
            return -1 if n is None else n

        return cls(run.batch_size, run.world_size, run.microbatch_size, steps(run.train_subset_batches),
                   steps(run.eval_subset_batches), run.max_epochs, run.eval_every, str(run.mask_prob))

    def limits(self) -> dict[str, int]:
        return {"train": self.train_batches, "test": self.eval_batches}


def run_shard_rows(spark: SparkSession, path: str, run: RunSettings = RunSettings(), rows_per_shard: int = ROWS_PER_SHARD) -> DataFrame:
    """The rows of existing shards that the run's steps reach; later shard folders are not read."""
    def split_rows(split: str, steps: int) -> DataFrame:
        rows = SH.scan_shards(spark, path, split)
        n = steps * run.batch_size * run.world_size
        return rows if steps < 0 else rows.where((F.col("shard_id") <= n // rows_per_shard) & (F.col("ord") < n))

    return split_rows("train", run.train_batches).unionByName(split_rows("test", run.eval_batches))


def prepare_batches(shard_rows: DataFrame, vocab, start_epoch: int = 0, run: RunSettings = RunSettings()) -> DataFrame:
    """Batch, repeat per epoch, pad and mask shard rows as the run's settings say.

    One wide shuffle groups each batch's rows to find its width; the epoch
    copies, padding and masking are narrow after it.
    """
    plan = batching.assign_batches(shard_rows, run.batch_size, run.world_size, run.microbatch_size, run.limits())
    plan = batching.add_batch_width(plan)
    rows = batching.expand_epochs(plan, run.epochs, run.eval_every, "test", start_epoch)
    rows = batching.pad_batches(rows, vocab.pad_id)
    rows = masking.mask_tokens(rows, vocab.vocab_size, vocab.pad_id, vocab.mask_id, run.mask_prob, run.seed)
    return rows.select(
        "sample_id", "split", "ord", F.col("epoch").cast("int").alias("epoch"), "rank", "step", "global_step",
        "slot", "microbatch", "input_ids", "attention_mask", "labels", "length",
    )


def _shard_rows(spark: SparkSession, c: Corpus, name: str) -> DataFrame:
    path = f"{job_dir(spark, name)}/out"
    build_shards_at(c, path)
    return run_shard_rows(spark, path)


def _write_prepared(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """Write prepared rows by split and epoch for the trainer, and read them back."""
    path = f"{job_dir(spark, 'prepared')}/rows"
    rows.write.option("compression", "zstd").partitionBy("split", "epoch").parquet(path)
    return spark.read.schema(rows.schema).parquet(path).select(rows.columns)


def prepare_run_data(spark: SparkSession, tables_dir: str, shards: str) -> DataFrame:
    """Training and evaluation rows of the newest configured run, with its own settings, from the shards stored at ``shards``."""
    newest = read_table(spark, tables_dir, "training_runs").orderBy(F.desc("created_at"), "run_id").first()
    if newest is None:
        raise ValueError(f"no training run is configured in {tables_dir}")
    run = RunSettings.of_run(newest)
    rows = prepare_batches(run_shard_rows(spark, shards, run), read_vocab(spark, tables_dir), run=run)
    return _write_prepared(spark, rows.select(F.lit(newest.run_id).cast("long").alias("run_id"), "*"))


def prepare_train_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training and evaluation rows of the reference run, read from the shards, written by split and epoch."""
    c = Corpus.open(spark, tables_dir)
    rows = prepare_batches(_shard_rows(spark, c, "prepare_train_batches"), c.vocab)
    return _write_prepared(spark, rows)


BATCH_ARRAYS = ["n_samples", "sample_ids", "input_ids", "attention_mask", "labels"]


def collated_batches(shard_rows: DataFrame, vocab, run: RunSettings = RunSettings()) -> DataFrame:
    """The run's batches as rectangular arrays: grouped once, then repeated for each epoch and masked in place."""
    plan = batching.assign_batches(shard_rows, run.batch_size, run.world_size, run.microbatch_size, run.limits())
    batches = batching.expand_epochs(batching.collate_batches(plan), run.epochs, run.eval_every)
    rows = masking.mask_batches(batches, vocab.vocab_size, vocab.pad_id, vocab.mask_id, run.mask_prob, run.seed)
    return rows.select("split", F.col("epoch").cast("int").alias("epoch"), "rank", "step", "global_step", *BATCH_ARRAYS)


def collate_train_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each batch of the reference run stacked into rectangular arrays, ordered by slot."""
    c = Corpus.open(spark, tables_dir)
    return collated_batches(_shard_rows(spark, c, "collate_train_batches"), c.vocab)


@dataclass(frozen=True)
class Stop:
    """Where a run stopped: every device had finished this epoch's train steps below ``step``."""

    epoch: int
    step: int


def batches_after_stop(shard_rows: DataFrame, run: RunSettings, stop: Stop, world_size: int) -> DataFrame:
    """The batches a stopped run still has to go through, dealt out anew to ``world_size`` devices.

    In the epoch of the stop these are the train samples that no finished step
    used, and its evaluation if it has one; after it, all samples of each epoch.
    A train sample is used once an epoch, however many devices go on.
    Batches of one device that are near in order are made by the same task.
    """
    used = stop.step * run.batch_size * run.world_size
    planned = batching.assign_batches(shard_rows, run.batch_size, run.world_size, None, run.limits())
    planned = planned.select("split", "ord", "sample_id", "input_ids", "length")

    def dealt(rows: DataFrame) -> DataFrame:
        rows = batching.assign_batches(rows, run.batch_size, world_size)
        rows = rows.withColumn("block", F.expr(f"cast(step div {STEPS_PER_FILE} as int)"))
        return batching.collate_batches(rows.repartition("split", "rank", "block"), ("split", "rank", "block", "step"))

    rest = dealt(planned.where((F.col("split") == "train") & (F.col("ord") >= used)).withColumn("ord", F.col("ord") - used))
    rest = rest.withColumn("epoch", F.lit(stop.epoch))
    later = F.sequence(F.lit(stop.epoch), F.lit(run.epochs - 1))
    evaluates = (F.col("epoch") + 1) % run.eval_every == 0
    whole = dealt(planned).withColumn("epoch", F.explode(later))
    whole = whole.where(F.when(F.col("split") == "test", evaluates).otherwise(F.col("epoch") > stop.epoch))
    return rest.unionByName(whole)


def export_batches(batches: DataFrame, vocab, run: RunSettings, path: str) -> DataFrame:
    """Mask batches and write each device its own files; return them as read back.

    A device reads ``rank=<r>/epoch=<e>/split=<s>/block=<b>`` by epoch, train
    before test, and by block; a file's rows are in training order.
    """
    order = ["rank", "epoch", "split", "block"]
    rows = masking.mask_batches(batches.sortWithinPartitions(*order, "step"), vocab.vocab_size, vocab.pad_id, vocab.mask_id, run.mask_prob, run.seed)
    rows.write.option("compression", "zstd").partitionBy(*order).parquet(path)
    return batches.sparkSession.read.schema(rows.schema).parquet(path).select("split", "epoch", "rank", "step", *BATCH_ARRAYS)


def export_trainer_batches(spark: SparkSession, tables_dir: str, epoch: int = 7, world_size: int = 4) -> DataFrame:
    """What the reference run still has to train on after stopping halfway through an epoch, for fewer devices."""
    c = Corpus.open(spark, tables_dir)
    run = RunSettings()
    rows = _shard_rows(spark, c, "export_trainer_batches")
    train = batching.assign_batches(rows.where("split = 'train'"), run.batch_size, run.world_size, None, run.limits())
    steps = train.agg(F.coalesce(F.max("step") + 1, F.lit(0))).first()[0]
    batches = batches_after_stop(rows, run, Stop(epoch, steps // 2), world_size)
    return export_batches(batches, c.vocab, run, f"{job_dir(spark, 'export_trainer_batches')}/batches")


def resume_after_crash(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The run's rows from the resume epoch on, without generating earlier epochs."""
    c = Corpus.open(spark, tables_dir)
    rows = prepare_batches(_shard_rows(spark, c, "resume_after_crash"), c.vocab, RESUME_EPOCH)
    return rows.select("sample_id", "split", "epoch", "rank", "step", "global_step", "slot", "input_ids", "attention_mask", "labels")


def mask_rate_by_epoch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Selected, masked, random and kept counts per split and epoch of the reference run.

    Counts come from the draws on exploded real positions; padding is never
    selected, so only real positions are drawn.
    """
    c = Corpus.open(spark, tables_dir)
    v = c.vocab
    limits = {"train": RUN_TRAIN_BATCHES, "test": RUN_EVAL_BATCHES}
    plan = batching.assign_batches(c.split_plan(), RUN_BATCH_SIZE, RUN_WORLD_SIZE, RUN_MICROBATCH_SIZE, limits)
    plan = batching.expand_epochs(plan, RUN_EPOCHS, RUN_EVAL_EVERY)
    rows = with_arrays(plan.select("sample_id", "split", "epoch"), c.samples())
    pa = masking.position_actions(rows, v.pad_id, v.mask_id, MASK_PROB, SEED)
    a = F.col("action")
    g = pa.groupBy("split", "epoch").agg(
        F.count(F.lit(1)).alias("n_real"),
        F.count_if(F.col("eligible")).alias("n_eligible"),
        F.count_if(a != "none").alias("n_selected"),
        F.count_if(a == "mask").alias("n_mask"),
        F.count_if(a == "random").alias("n_random"),
        F.count_if(a == "keep").alias("n_kept"),
    )
    rate = F.when(F.col("n_eligible") > 0, F.col("n_selected") / F.col("n_eligible"))
    return g.select("split", F.col("epoch").cast("int").alias("epoch"), "n_real", "n_eligible", "n_selected", "n_mask", "n_random", "n_kept", rate.alias("selected_rate"))
