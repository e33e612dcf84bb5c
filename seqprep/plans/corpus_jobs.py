"""Jobs over the delivered corpus: current cells, checks, splits and profiles.

Each job takes a SparkSession and the folder holding the input tables and
returns a DataFrame; nothing is collected except the one-row dictionary check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seqprep.functions import cells as C
from seqprep.operators import batching, cells, split
from seqprep.operators.cells import CELL_COLUMNS
from seqprep.plans.corpus import with_arrays
from seqprep.plans.corpus import RUN_BATCH_SIZE, RUN_EPOCHS, RUN_EVAL_EVERY, RUN_MICROBATCH_SIZE, RUN_WORLD_SIZE, SEED, TEST_SIZE, Corpus
from seqprep.session import job_dir
from seqprep.sources.keyed_table import KeyedTable
from seqprep.sources.tables import read_table
from seqprep.sources.vocab import vocab_summary

PROFILE_BUCKET = 256


def latest_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current row per cell: the latest delivery wins, content unchecked.

    The rows are stored in a table keyed by cell, which later deliveries update in place.
    """
    table = KeyedTable(spark, f"{job_dir(spark, 'latest_cells')}/cells", ["cell_id"], "delivered_at")
    corpus = read_table(spark, tables_dir, "cell_corpus")
    table.upsert(corpus)
    return (table.read() if table.parts() else corpus).select(CELL_COLUMNS)


def validate_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every current cell with the first problem that keeps the model from taking it."""
    c = Corpus.open(spark, tables_dir)
    # judged where each row is read, so the latest delivery is chosen without moving its ids
    v = cells.validate_samples(c.raw(), c.vocab.vocab_size).drop("input_ids", "tissue")
    return cells.latest_cells(v).select("cell_id", "study_id", "source_file", "n_ids", "length", "problem")


def project_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current cells with an array, cast to the sample schema and cut to 2,048 ids."""
    corpus = read_table(spark, tables_dir, "cell_corpus")
    return cells.project_samples(cells.latest_cells(corpus))


def load_vocab(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vocabulary size, pad and mask ids; fails on a broken dictionary."""
    return vocab_summary(read_table(spark, tables_dir, "token_dictionary"))


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact seeded 90/10 split of the usable samples with gap-free ``ord``."""
    return Corpus.open(spark, tables_dir).split_plan().select("sample_id", "split", "ord", "length")


def threshold_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-sample hash-threshold split, stable as new cells arrive."""
    c = Corpus.open(spark, tables_dir)
    return split.threshold_split(c.narrow_samples(), TEST_SIZE, SEED).select("sample_id", "split", "u1")


def _run_batches(c: Corpus, limited: bool) -> DataFrame:
    return c.run_plan(limited=limited)


def assign_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Device, step, slot and microbatch of each sample for 8 devices x 16."""
    plan = _run_batches(Corpus.open(spark, tables_dir), limited=False)
    return plan.select("sample_id", "split", "ord", "rank", "step", "slot", "microbatch")


def pad_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Samples right-padded to their batch's longest sample, with attention masks."""
    c = Corpus.open(spark, tables_dir)
    plan = batching.add_batch_width(_run_batches(c, limited=False))
    rows = batching.pad_batches(_join_arrays(plan, c), c.vocab.pad_id)
    return rows.select("sample_id", "split", "rank", "step", "slot", "input_ids", "attention_mask", "length")


def _join_arrays(plan: DataFrame, c: Corpus) -> DataFrame:
    return with_arrays(plan, c.samples())


def mask_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split samples corrupted by the 80/10/10 rule at epoch 0, with labels and actions."""
    from seqprep.operators import masking

    c = Corpus.open(spark, tables_dir)
    rows = _join_arrays(c.split_plan(), c)
    v = c.vocab
    out = masking.mask_tokens(rows, v.vocab_size, v.pad_id, v.mask_id, "0.15", SEED, with_actions=True)
    return out.select("sample_id", "split", "input_ids", "labels", "actions")


def epoch_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Steps, samples and global step range of each split in each of the ten epochs."""
    plan = _run_batches(Corpus.open(spark, tables_dir), limited=True)
    per_split = plan.groupBy("split").agg(
        F.count_distinct("step").alias("n_steps"), F.count(F.lit(1)).alias("n_samples")
    )
    epochs = F.sequence(F.lit(0), F.lit(RUN_EPOCHS - 1))
    visible = F.when(F.col("split") == "test", F.filter(epochs, lambda e: (e + 1) % RUN_EVAL_EVERY == 0)).otherwise(epochs)
    out = per_split.withColumn("epoch", F.explode(visible))
    return out.select(
        "split",
        F.col("epoch").cast("int").alias("epoch"),
        "n_steps",
        "n_samples",
        (F.col("epoch") * F.col("n_steps")).cast("long").alias("first_global_step"),
        (F.col("epoch") * F.col("n_steps") + F.col("n_steps") - 1).cast("long").alias("last_global_step"),
    )


def _current_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(cell_id, study_id, size)`` of current cells with an array, cut to 2,048.

    Only fixed-width values enter the latest-delivery aggregate, so arrays are
    read once and never shuffled.
    """
    raw = read_table(spark, tables_dir, "cell_corpus")
    per_row = raw.select(
        "cell_id", "delivered_at", "study_id",
        F.least(F.size("input_ids"), F.lit(C.MAX_LENGTH)).cast("int").alias("size"),
        F.col("input_ids").isNull().alias("is_null"),
    )
    latest = per_row.groupBy("cell_id").agg(
        F.max_by("study_id", "delivered_at").alias("study_id"),
        F.max_by("size", "delivered_at").alias("size"),
        F.max_by("is_null", "delivered_at").alias("is_null"),
    )
    return latest.where(~F.col("is_null")).drop("is_null")


def _size_profile(sizes: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    g = sizes.withColumn("bucket", F.expr(f"cast(size div {PROFILE_BUCKET} as int)"))
    return g.groupBy(*by, "bucket").agg(
        F.count(F.lit(1)).alias("n_samples"),
        F.sum("size").cast("long").alias("n_tokens"),
        F.min("size").cast("int").alias("min_length"),
        F.max("size").cast("int").alias("max_length"),
    )


def corpus_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Samples and tokens per length bucket of 256 over the projected current cells."""
    return _size_profile(_current_sizes(spark, tables_dir))


def corpus_profile_by_study(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The length profile per source study."""
    return _size_profile(_current_sizes(spark, tables_dir), ("study_id",))


def split_balance_by_study(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train and test counts per study, to check the split spreads studies evenly."""
    plan = Corpus.open(spark, tables_dir).split_plan(carry=("length", "study_id"))
    g = plan.groupBy("study_id").agg(
        F.count_if(F.col("split") == "train").alias("n_train"),
        F.count_if(F.col("split") == "test").alias("n_test"),
        F.sum(F.when(F.col("split") == "test", F.col("length")).otherwise(0)).cast("long").alias("n_tokens_test"),
    )
    return g.select(
        "study_id", "n_train", "n_test",
        (F.col("n_test") / (F.col("n_train") + F.col("n_test"))).alias("test_share"),
        "n_tokens_test",
    )


def cells_by_tissue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable cells, test share and tokens per cleaned tissue label."""
    c = Corpus.open(spark, tables_dir)
    rows = c.split_plan(("length", "tissue")).withColumn("tissue", C.clean_tissue(F.col("tissue")))
    g = rows.groupBy("tissue").agg(
        F.count(F.lit(1)).alias("n_cells"),
        F.count_if(F.col("split") == "test").alias("n_test"),
        F.sum("length").cast("long").alias("n_tokens"),
    )
    return g.select("tissue", "n_cells", "n_test", (F.col("n_test") / F.col("n_cells")).alias("test_share"), "n_tokens")


def token_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences, cells and mean position of every dictionary token in the usable corpus."""
    c = Corpus.open(spark, tables_dir)
    s = c.samples().select("sample_id", "input_ids")
    pos = s.select(F.posexplode("input_ids").alias("pos", "token_id"))
    occ = pos.groupBy("token_id").agg(F.count(F.lit(1)).alias("n_occurrences"), F.avg("pos").alias("mean_pos"))
    cells_with = s.select(F.explode(F.array_distinct("input_ids")).alias("token_id")).groupBy("token_id").agg(
        F.count(F.lit(1)).alias("n_cells")
    )
    d = c.vocab.table
    out = d.join(occ, "token_id", "left").join(cells_with, "token_id", "left")
    return out.select(
        "token", "token_id",
        F.coalesce("n_occurrences", F.lit(0)).cast("long").alias("n_occurrences"),
        F.coalesce("n_cells", F.lit(0)).cast("long").alias("n_cells"),
        "mean_pos",
    )


def vocab_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids outside the dictionary, and pad or mask ids used inside cells.

    The dictionary is checked to hold exactly the ids 0 to V - 1, so an id is
    unknown exactly when it lies outside that range; no join is needed.
    """
    c = Corpus.open(spark, tables_dir)
    v = c.vocab
    odd = F.filter(
        "input_ids",
        lambda x: x.isNotNull() & ((x < 0) | (x >= v.vocab_size) | (x == v.pad_id) | (x == v.mask_id)),
    )
    # only the odd ids take part in choosing the latest delivery
    cur = cells.latest_cells(c.raw().select("cell_id", "delivered_at", odd.alias("odd")))
    hits = cur.select("cell_id", F.explode("odd").alias("id"))
    per_cell = hits.groupBy("id", "cell_id").agg(F.count(F.lit(1)).alias("n"))
    g = per_cell.groupBy("id").agg(F.sum("n").cast("long").alias("n_occurrences"), F.count(F.lit(1)).alias("n_cells"))
    kind = F.when((F.col("id") == v.pad_id) | (F.col("id") == v.mask_id), F.lit("special")).otherwise(F.lit("unknown"))
    return g.select(F.col("id").cast("int").alias("id"), kind.alias("kind"), "n_occurrences", "n_cells")


def delivery_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered file: rows, repeats, superseded rows and rows by problem."""
    c = Corpus.open(spark, tables_dir)
    raw = c.raw()
    per_row = raw.select(
        "source_file", "cell_id", "delivered_at",
        C.problem(F.col("input_ids"), F.col("length"), c.vocab.vocab_size).alias("problem"),
    )
    distinct = per_row.groupBy("cell_id", "delivered_at", "source_file", "problem").agg(F.count(F.lit(1)).alias("copies"))
    latest = per_row.groupBy("cell_id").agg(F.max("delivered_at").alias("latest"))
    rows = distinct.join(latest, "cell_id")
    p = F.col("problem")
    g = rows.groupBy("source_file").agg(
        F.sum("copies").cast("long").alias("n_rows"),
        F.sum(F.col("copies") - 1).cast("long").alias("n_repeats"),
        F.count_if(F.col("delivered_at") < F.col("latest")).alias("n_superseded"),
        *[F.count_if(p == name).alias(f"n_{name}") for name in C.PROBLEMS],
        F.min("delivered_at").alias("first_delivered"),
        F.max("delivered_at").alias("last_delivered"),
    )
    return g


def cell_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells delivered more than once, with first and last size and whether content changed.

    Redelivered cells are found on narrow rows first; only their rows carry
    arrays into the comparison.
    """
    raw = read_table(spark, tables_dir, "cell_corpus")
    versions = raw.select("cell_id", "delivered_at").distinct()
    redelivered = versions.groupBy("cell_id").agg(F.count(F.lit(1)).alias("n_versions")).where(F.col("n_versions") > 1)
    rows = raw.select("cell_id", "delivered_at", "input_ids").join(redelivered, "cell_id")
    g = rows.groupBy("cell_id").agg(
        F.first("n_versions").alias("n_versions"),
        F.min("delivered_at").alias("first_delivered"),
        F.max("delivered_at").alias("last_delivered"),
        F.min_by("input_ids", "delivered_at").alias("first_ids"),
        F.max_by("input_ids", "delivered_at").alias("last_ids"),
    )
    return g.select(
        "cell_id",
        F.col("n_versions").cast("int").alias("n_versions"),
        "first_delivered", "last_delivered",
        F.size("first_ids").alias("first_size"),
        F.size("last_ids").alias("last_size"),
        (~F.col("first_ids").eqNullSafe(F.col("last_ids"))).alias("content_changed"),
    )


def padding_efficiency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of padding in the reference run's batches, per split (narrow rows only)."""
    plan = batching.add_batch_width(_run_batches(Corpus.open(spark, tables_dir), limited=True))
    per_batch = plan.groupBy("split", "rank", "step").agg(
        F.sum("length").alias("real"), F.count(F.lit(1)).alias("n"), F.max("width").alias("width")
    )
    g = per_batch.groupBy("split").agg(
        F.count(F.lit(1)).alias("n_batches"),
        F.sum("real").cast("long").alias("n_real"),
        F.sum(F.col("n") * F.col("width")).cast("long").alias("n_padded"),
        F.max("width").cast("int").alias("max_width"),
    )
    return g.select("split", "n_batches", "n_real", "n_padded", (1 - F.col("n_real") / F.col("n_padded")).alias("pad_share"), "max_width")


def device_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Samples, steps, short steps and tokens per split and device."""
    plan = _run_batches(Corpus.open(spark, tables_dir), limited=False)
    per_step = plan.groupBy("split", "rank", "step").agg(F.count(F.lit(1)).alias("n"), F.sum("length").alias("tokens"))
    return per_step.groupBy("split", "rank").agg(
        F.sum("n").cast("long").alias("n_samples"),
        F.count(F.lit(1)).alias("n_steps"),
        F.count_if(F.col("n") < RUN_BATCH_SIZE).alias("n_short"),
        F.sum("tokens").cast("long").alias("n_tokens"),
    )


def mask_summary_by_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Real, padded and masked token counts per split: 90/10 split, 16 per batch, one device, 15%.

    Padding comes from the narrow batch plan (batch width minus length);
    the mask branches are counted from the keyed draws on exploded real
    positions, so no padded or masked array is built.
    """
    from seqprep.operators import masking

    c = Corpus.open(spark, tables_dir)
    v = c.vocab
    plan = batching.add_batch_width(batching.assign_batches(c.split_plan(), 16, 1))
    sizes = plan.groupBy("split").agg(
        F.count(F.lit(1)).alias("n_samples"),
        F.count_distinct("step").alias("n_batches"),
        F.sum("length").cast("long").alias("n_tokens"),
        F.sum(F.col("width") - F.col("length")).cast("long").alias("n_pad"),
    )
    rows = _join_arrays(plan.select("sample_id", "split"), c)
    a = F.col("action")
    drawn = masking.position_actions(rows, v.pad_id, v.mask_id, "0.15", SEED, epoch_col=None).groupBy("split").agg(
        F.count_if(a != "none").alias("n_selected"),
        F.count_if(a == "mask").alias("n_mask"),
        F.count_if(a == "random").alias("n_random"),
        F.count_if(a == "keep").alias("n_kept"),
    )
    out = sizes.join(drawn, "split", "left")
    return out.select(
        "split", "n_samples", "n_batches", "n_tokens", "n_pad",
        *[F.coalesce(F.col(n), F.lit(0)).cast("long").alias(n) for n in ("n_selected", "n_mask", "n_random", "n_kept")],
    )


def corpus_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row over the delivered corpus: rows, repeats, cells, usable samples, tokens, studies.

    Per-cell and per-study rows are unioned and reduced by one aggregate, so
    no join of single-row results is needed.
    """
    c = Corpus.open(spark, tables_dir)
    raw = c.raw()
    per_row = raw.select(
        "cell_id", "delivered_at", "study_id",
        F.size("input_ids").alias("size"),
        C.usable(F.col("input_ids"), F.col("length"), c.vocab.vocab_size).alias("usable"),
    )
    versions = per_row.groupBy("cell_id", "delivered_at").agg(
        F.count(F.lit(1)).alias("copies"), F.first("size").alias("size"), F.first("usable").alias("usable")
    )
    per_cell = versions.groupBy("cell_id").agg(
        F.sum("copies").alias("copies"),
        F.count(F.lit(1)).alias("n_versions"),
        F.max_by("size", "delivered_at").alias("size"),
        F.max_by("usable", "delivered_at").alias("usable"),
    ).select(F.lit("cell").alias("kind"), "copies", "n_versions", "size", "usable")
    studies = per_row.groupBy("study_id").agg(F.count(F.lit(1)).alias("copies")).select(
        F.lit("study").alias("kind"), F.lit(None).cast("long").alias("copies"), F.lit(None).cast("long").alias("n_versions"),
        F.lit(None).cast("int").alias("size"), F.lit(None).cast("boolean").alias("usable"),
    )
    both = per_cell.unionByName(studies)
    is_cell = F.col("kind") == "cell"
    return both.agg(
        F.sum("copies").cast("long").alias("n_rows"),
        (F.sum("copies") - F.sum("n_versions")).cast("long").alias("n_exact_repeats"),
        F.count_if(is_cell).alias("n_cells"),
        F.count_if(F.col("n_versions") > 1).alias("n_redelivered"),
        F.count_if(F.col("usable")).alias("n_usable"),
        F.coalesce(F.sum("size"), F.lit(0)).cast("long").alias("n_current_tokens"),
        F.min("size").cast("int").alias("min_length"),
        F.max("size").cast("int").alias("max_length"),
        F.avg("size").alias("avg_length"),
        F.count_if(F.col("kind") == "study").alias("n_studies"),
    )


TOP_TOKENS = 100
QUANTILE_ACCURACY = 10_000


def approx_top_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 most frequent ids of the usable corpus with their counts.

    Usable ids lie in [0, V), so the per-id count table never exceeds the
    vocabulary: each task keeps at most V partial counts, which bounds memory
    whatever the corpus size, and the counts are exact (zero error).
    """
    c = Corpus.open(spark, tables_dir)
    ids = c.samples().select(F.explode("input_ids").alias("token_id"))
    counts = ids.groupBy("token_id").agg(F.count(F.lit(1)).alias("est_count"))
    # at most V rows: ranking them in one task is bounded by the vocabulary
    w = Window.orderBy(F.desc("est_count"), F.asc("token_id"))
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= TOP_TOKENS)
    return ranked.select(F.col("rank").cast("int"), F.col("token_id").cast("int"), F.col("est_count").cast("long"))


def approx_distinct_tokens_by_study(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct genes per study estimated with HyperLogLog++ (1% relative error)."""
    c = Corpus.open(spark, tables_dir)
    s = c.samples()
    est = s.select("study_id", F.explode("input_ids").alias("id")).groupBy("study_id").agg(
        F.approx_count_distinct("id", 0.01).alias("est_distinct")
    )
    n = c.narrow_samples().groupBy("study_id").agg(F.count(F.lit(1)).alias("n_cells"))
    return n.join(est, "study_id").select("study_id", "n_cells", F.col("est_distinct").cast("long"))


def length_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate p50, p90 and p99 of uncut cell sizes per study and overall."""
    raw = read_table(spark, tables_dir, "cell_corpus")
    per_row = raw.select("cell_id", "delivered_at", "study_id", F.size("input_ids").alias("size"))
    cur = per_row.groupBy("cell_id").agg(
        F.max_by("study_id", "delivered_at").alias("study_id"), F.max_by("size", "delivered_at").alias("size")
    ).where(F.col("size").isNotNull())

    def agg(df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("n"), F.percentile_approx("size", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias("q"))

    by_study = agg(cur.groupBy("study_id"))
    overall = agg(cur.groupBy()).select(F.lit(None).cast("long").alias("study_id"), "n", "q")
    both = by_study.unionByName(overall)
    return both.select("study_id", "n", *[F.col("q")[i].cast("int").alias(n) for i, n in enumerate(("p50", "p90", "p99"))])
