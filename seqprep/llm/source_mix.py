"""Mixing the sources of a corpus to target weights.

Each source's documents are shuffled and laid end to end, again and again as
long as its target asks, and cut into blocks of equal word counts.  The order
of the mix is a low-discrepancy sequence: slot i takes the source in whose
share of the unit interval the i-th golden-ratio point falls.  So every
stretch of the mix holds the sources near their weights.  The n-th slot of a
source takes its n-th block.

Running totals and ranks are built in two steps (totals of small buckets, then
order inside a bucket), so no source, however large, is sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seqprep.llm.batches import free_name

WEIGHTS = (5.0, 2.0, 1.0)
MAX_REPEATS = 3
BLOCK_WORDS = 8192
GOLDEN = (5 ** 0.5 - 1) / 2
BUCKETS = 4096
SLOTS_PER_BUCKET = 1 << 16
WORDS = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: dict[str | None, int], weights: tuple[float, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> dict[str | None, float]:
    """Words to take from each source.

    Sources in code-point order, null last, take the weights in turn and share
    the total size.  A target stops at ``max_repeats`` times its source's size;
    the excess is shared again among the others by weight.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    targets, open_, left = {}, list(names), float(sum(sizes.values()))
    while open_:
        total = sum(weight[s] for s in open_)
        full = [s for s in open_ if left * weight[s] / total > max_repeats * sizes[s]]
        if not full:
            return targets | {s: left * weight[s] / total for s in open_}
        for s in full:
            targets[s] = float(max_repeats * sizes[s])
            left -= targets[s]
        open_ = [s for s in open_ if s not in full]
    return targets


def running_total(df: DataFrame, value: Column, group: list[str], bucket: Column, order: list[str], name: str) -> DataFrame:
    """Add the sum of ``value`` over the earlier rows of the group; buckets ascend with the order."""
    df = df.withColumn("_bucket", bucket).withColumn("_value", value)
    sums = df.groupBy(*group, "_bucket").agg(F.sum("_value").alias("_sum"))
    before = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(*group, "_bucket", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before"))
    inside = Window.partitionBy(*group, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    df = df.withColumn("_inside", F.coalesce(F.sum("_value").over(inside), F.lit(0))).join(sums, [*group, "_bucket"])
    return df.withColumn(name, F.col("_before") + F.col("_inside")).drop("_bucket", "_value", "_inside", "_before")


def mix_schedule(spark: SparkSession, blocks: list[int]) -> DataFrame:
    """Slots (slot, source_no, block): source number s gets exactly ``blocks[s]`` slots.

    Slots that the sequence gives a source beyond its number are left out, and
    the few it still lacks at the end follow there.
    """
    total, upper, edges = max(sum(blocks), 1), 0, []
    for n in blocks:
        upper += n
        edges.append(upper / total)
    point = (F.col("id") + 1) * F.lit(GOLDEN)
    edge_array = F.array(*[F.lit(e) for e in edges[:-1]]) if len(edges) > 1 else F.expr("array(2.0D)")
    slots = spark.range(sum(blocks)).withColumn("point", point - F.floor(point))
    slots = slots.select("id", F.size(F.filter(edge_array, lambda e: e <= F.col("point"))).alias("source_no"))
    slots = running_total(slots, F.lit(1), ["source_no"], F.floor(F.col("id") / SLOTS_PER_BUCKET), ["id"], "block")
    wanted = spark.createDataFrame(list(enumerate(blocks)), "source_no int, wanted long")
    slots = slots.join(F.broadcast(wanted), "source_no").where("block < wanted").select(F.col("id").alias("slot"), "source_no", "block")
    have = slots.groupBy("source_no").agg(F.count("*").alias("have"))
    late = F.broadcast(wanted).join(have, "source_no", "left").withColumn("have", F.coalesce("have", F.lit(0))).where("have < wanted")
    earlier = Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, -1)  # one row per source
    late = late.withColumn("start", F.lit(sum(blocks)) + F.coalesce(F.sum(F.col("wanted") - F.col("have")).over(earlier), F.lit(0)) - F.col("have"))
    late = late.select("source_no", "start", F.explode(F.sequence("have", F.col("wanted") - 1)).alias("block"))
    return slots.unionByName(late.select((F.col("start") + F.col("block")).alias("slot"), "source_no", "block"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS,
                block_words: int = BLOCK_WORDS, seed: int = 42) -> DataFrame:
    """The pieces of documents that fill each slot of the mix.

    ``docs`` needs ``doc_id``, ``source`` and ``text``.  Returns one row per
    slot and piece: doc_id, source, size, doc_key, source_size, target, slot,
    repeat (which pass over the source), word_start and taken (words).
    Documents of which nothing is taken have one row with a null slot and 0
    taken, so no input row is lost.  Null texts have size 0; a null source is
    a source of its own.  The number of sources, one row each, must fit the
    driver, as their weights do.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORDS)), F.lit(0)).cast("long").alias("size"),
                       F.xxhash64("text").alias("doc_key"))
    sizes = {r.source: r.n for r in docs.groupBy("source").agg(F.sum("size").alias("n")).collect()}
    targets = source_targets(sizes, weights, max_repeats)
    names = list(targets)
    words = [int(targets[s]) for s in names]
    table = spark.createDataFrame([(i, s, sizes[s], targets[s], n) for i, (s, n) in enumerate(zip(names, words))],
                                  "source_no int, name string, source_size long, target double, words long")
    docs = docs.join(F.broadcast(table), F.col("source").eqNullSafe(F.col("name"))).drop("name")
    docs = docs.withColumn("at", F.xxhash64(F.lit(seed), "doc_id", "doc_key"))
    docs = running_total(docs, F.col("size"), ["source_no"], F.shiftright("at", 64 - 12), ["at", "doc_id", "doc_key"], "start")

    repeats = F.expr("if(size = 0 or start >= words, null, sequence(0, cast((words - 1 - start) div source_size as int)))")
    pieces = docs.withColumn("repeat", F.explode_outer(repeats))
    begin, end = F.expr("repeat * source_size + start"), F.expr("least(repeat * source_size + start + size, words)")
    pieces = pieces.withColumn("begin", begin).withColumn("end", end)
    pieces = pieces.withColumn("block", F.explode_outer(F.expr(f"sequence(begin div {block_words}, (end - 1) div {block_words})")))
    cut = F.greatest("begin", F.col("block") * block_words)
    pieces = pieces.withColumn("taken", F.coalesce(F.least("end", (F.col("block") + 1) * block_words) - cut, F.lit(0)))
    pieces = pieces.withColumn("word_start", cut - F.col("begin"))
    slots = mix_schedule(spark, [-(-n // block_words) for n in words])
    return pieces.join(slots, ["source_no", "block"], "left").select(
        "doc_id", "source", "size", "doc_key", "source_size", "target", "slot", "repeat", "word_start",
        F.expr("if(slot is null, 0, taken)").alias("taken"), "start")


def words_taken(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes from every document, with its source's size and target, and the first slot that takes any."""
    pieces = mix_sources(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    rows = pieces.groupBy("source", "start", "doc_id", "doc_key", "size")
    return rows.agg(F.first("source_size").alias("source_size"), F.first("target").alias("target"), F.sum("taken").alias("taken"),
                    F.min("slot").alias("first_slot")).select("doc_id", "size", "source_size", "target", "taken", "first_slot")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents that the mix takes, whole, once for each pass over their source that reaches them."""
    taken = mix_sources(docs).where("taken > 0").groupBy("doc_id", "source", "doc_key").agg((F.max("repeat") + 1).alias("copies"))
    same = [F.col(f"d.{c}").eqNullSafe(F.col(f"t.{c}")) for c in ("doc_id", "source")]
    joined = docs.alias("d").join(taken.alias("t"), same[0] & same[1] & (F.xxhash64("d.text") == F.col("t.doc_key")))
    copy = free_name(docs.columns, "copy")
    return joined.select(*[F.col(f"d.`{c}`") for c in docs.columns], F.explode(F.expr("sequence(1, t.copies)")).alias(copy)).drop(copy)
