"""Near-duplicate documents by weighted MinHash.

Texts become sets of five-word shingles with TF-IDF weights.  Improved
consistent weighted sampling draws 64 samples from each set; two sets agree on
a sample with a probability equal to their weighted Jaccard similarity.  Bands
of four samples put likely duplicates into common buckets, and the exact
similarity of the texts decides, weighted or plain, whichever is higher.

Weights stay within a tenth of each other.  In a large group of near copies the
words they share are frequent and each copy's own words are rare, so wider
weights would pull the copies apart.

Buckets can be huge, so pairs aren't listed.  In each round one document of a
bucket's largest class is compared with those of its other classes; at first the
one with the lowest id, as others may be copies of it, then one drawn for each
bucket, so a document meets many.  Linked classes merge.
Rounds go on while they help; then all pairs left between classes are compared,
so no link between them is lost.  Only pairs that can't be similar are left out:
a document's shingles that no other document has bound its similarity to all of
them, and a sketch of 1,024 bits tells in how many shingles two documents differ
at least.  So a large group of texts that differ a little too much costs a
comparison of bits for each pair, and of texts for few.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqprep.llm.batches import slices
from seqprep.llm.words import LOWER, mix, run_hashes, split_words, text_bytes, word_hashes
from seqprep.session import job_dir

SHINGLE_WORDS = 5
SIMILARITY = 0.8
SAMPLES = 64
BAND = 4
#: All pairs left between classes are compared once there are at most so many for each
#: document in a bucket, or once a round after the first few has left more than half of them.
FEW_PAIRS = 4
LEAST_ROUNDS = 3
#: Shingles are first counted together in this many counters, to leave out most that can't be frequent.
COUNTERS = 1 << 18
HASH_BITS = 44
#: Bits of the sketch that bounds how far two texts differ; it tells little of texts with many more shingles than this.
SKETCH_BITS = 1024
#: Weight of a rare shingle; one that all documents have weighs 1.
RARE_WEIGHT = 1.1
#: Shingles in a smaller share of the documents than this all count as rare.  The
#: others are at most 1 / FREQUENT times as many as a document has on average.
FREQUENT = 0.01


def shingles(text: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingle hashes, their counts, and the first entry of each row.

    Case is ignored for ASCII letters.  A text of one to four words is one shingle.
    """
    data, offsets = text_bytes(text)
    data = LOWER[data]
    starts, ends, first = split_words(data, offsets)
    words, n = word_hashes(data, starts, ends), np.diff(first)
    per_row = np.maximum(n - SHINGLE_WORDS + 1, 0)
    row = np.repeat(np.arange(len(n)), per_row)
    at = np.arange(len(row)) - np.repeat(np.cumsum(per_row) - per_row, per_row) + first[row]
    found = run_hashes(words, SHINGLE_WORDS)[at] if len(row) else np.zeros(0, np.uint64)
    short = np.flatnonzero((n > 0) & (n < SHINGLE_WORDS))
    if len(short):
        own = np.array([run_hashes(words[first[i]:first[i + 1]], int(n[i]))[0] for i in short])
        row, found = np.append(row, short), np.append(found, own)
    keys, counts = np.unique(row.astype(np.uint64) << np.uint64(HASH_BITS) | found >> np.uint64(64 - HASH_BITS), return_counts=True)
    first = np.searchsorted(keys, np.arange(len(n) + 1, dtype=np.uint64) << np.uint64(HASH_BITS))
    return keys & np.uint64((1 << HASH_BITS) - 1), counts, first


def weight_of_share(share: np.ndarray) -> np.ndarray:
    """Weight of shingles by the share of documents that have them: the logarithm of its inverse, on a scale from 1 to RARE_WEIGHT."""
    return (1 + (RARE_WEIGHT - 1) * np.clip(np.log(share) / np.log(FREQUENT), 0, 1)).astype(np.float32)


def shingle_weights(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The frequent shingles in order, and their weights by exact document frequency.

    A frequent shingle's counter is at least as high as its own frequency, so
    only shingles of high counters are counted one by one.  The last entry is no
    shingle; it ends the search in ``weigh``.
    """
    def run(batches):
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                total += np.bincount((shingles(part.column("text"))[0] % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at.astype(np.int32)), pa.array(total[at])], ["counter", "n"])

    def run_high(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                hashes = shingles(part.column("text"))[0]
                found, n = np.unique(hashes[high.value[(hashes % np.uint64(COUNTERS)).astype(np.int64)]], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], ["shingle", "n"])

    n_docs = docs.count()
    least = FREQUENT * n_docs
    table = docs.select("text").mapInArrow(run, "counter int, n long").groupBy("counter").agg(F.sum("n").alias("n")).where(F.col("n") >= least).toArrow()
    counters = np.zeros(COUNTERS, bool)
    counters[np.asarray(table["counter"])] = True
    high = docs.sparkSession.sparkContext.broadcast(counters)
    table = docs.select("text").mapInArrow(run_high, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n")).where(F.col("n") >= least).toArrow().sort_by("shingle")
    weights = weight_of_share(np.asarray(table["n"]) / max(n_docs, 1))
    return np.append(np.asarray(table["shingle"]).astype(np.uint64), ~np.uint64(0)), np.append(weights, np.float32(RARE_WEIGHT))


def weigh(hashes: np.ndarray, counts: np.ndarray, idf: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Each shingle's count times its weight."""
    frequent, weights = idf
    at = np.searchsorted(frequent, hashes)
    return counts * np.where(frequent[at] == hashes, weights[at], np.float32(RARE_WEIGHT)).astype(np.float64)


@lru_cache(maxsize=1)
def _draws() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The random numbers of the sampling scheme, looked up by parts of a shingle's hash."""
    rng = np.random.default_rng(20)
    shape = (1 << 14, SAMPLES)
    return (rng.gamma(2, 1, shape).astype(np.float32), np.log(rng.gamma(2, 1, shape)).astype(np.float32), rng.random(shape, np.float32))


def weighted_samples(hashes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """SAMPLES consistent samples of one weighted set, as 64-bit values."""
    gamma, log_c, beta = _draws()
    best, out = np.full(SAMPLES, np.inf, np.float32), np.zeros(SAMPLES, np.uint64)
    column = np.arange(SAMPLES)
    for i in range(0, len(hashes), 4096):
        h = hashes[i:i + 4096]
        part = [(h >> np.uint64(s) & np.uint64(0x3FFF)).astype(np.int64) for s in (0, 14, 28)]
        r, b = gamma[part[0]], beta[part[2]]
        level = np.floor(np.log(weights[i:i + 4096])[:, None] / r + b)
        value = log_c[part[1]] - r * (level - b + 1)
        k = np.argmin(value, axis=0)
        lower = value[k, column]
        sample = mix(h[k] + level[k, column].astype(np.int64).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        out = np.where(lower < best, sample, out)
        best = np.minimum(lower, best)
    return out


def _sketches(docs: DataFrame, idf) -> DataFrame:
    """``id``, ``content`` (equal for equal weighted sets) and ``bands``, for documents with words."""
    def run(batches):
        powers = np.arange(1, BAND + 1, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93) | np.uint64(1)
        number = np.arange(SAMPLES // BAND, dtype=np.uint64)
        for batch in batches:
            for part in slices(batch, "text"):
                hashes, counts, first = shingles(part.column("text"))
                weights = weigh(hashes, counts, idf.value)
                content = np.concatenate([[np.uint64(0)], np.cumsum(mix(hashes * np.uint64(0x9E3779B97F4A7C15) + counts.astype(np.uint64)))])
                content = mix(content[first[1:]] - content[first[:-1]])
                rows = np.flatnonzero(np.diff(first))
                bands = [mix((weighted_samples(hashes[first[i]:first[i + 1]], weights[first[i]:first[i + 1]]).reshape(-1, BAND) * powers)
                             .sum(axis=1, dtype=np.uint64) + number) for i in rows]
                flat = np.concatenate(bands) if bands else np.zeros(0, np.uint64)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id").take(pa.array(rows)), pa.array(content[rows].view(np.int64)),
                     pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * (SAMPLES // BAND), flat.view(np.int64))],
                    ["id", "content", "bands"])

    return docs.mapInArrow(run, "id long, content long, bands array<long>")


def weighted_jaccard(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Similarity of two weighted sets given as sorted distinct hashes and weights."""
    _, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    both = np.minimum(a[1][i], b[1][j]).sum()
    return float(both / (a[1].sum() + b[1].sum() - both))


def _similar(pairs: DataFrame, texts: DataFrame, idf, similarity: float) -> DataFrame:
    """The pairs (a, b) whose texts reach the similarity, with the shingles' weights or without."""
    def run(batches):
        def sets(column):
            hashes, counts, first = shingles(column)
            weights = weigh(hashes, counts, idf.value)
            return [((hashes[i:j], weights[i:j]), (hashes[i:j], counts[i:j])) for i, j in zip(first[:-1], first[1:])]

        for batch in batches:
            for part in slices(batch, "text"):
                ok = [any(weighted_jaccard(*both) >= similarity for both in zip(x, y)) for x, y in zip(sets(part.column("text")), sets(part.column("other")))]
                yield part.select(["a", "b"]).filter(pa.array(ok, pa.bool_()))

    left = texts.withColumnRenamed("id", "a")
    right = texts.withColumnsRenamed({"id": "b", "text": "other"})
    return pairs.join(left, "a").join(right, "b").select("a", "b", "text", "other").mapInArrow(run, "a long, b long")


def shared_weights(texts: DataFrame, idf) -> DataFrame:
    """``id``, total ``weight``, and the weight ``shared`` of the shingles that other rows of ``texts`` have too."""
    def run(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                hashes, counts, first = shingles(part.column("text"))
                weights = weigh(hashes, counts, idf.value)
                row = np.repeat(np.arange(len(part)), np.diff(first))
                ids = part.column("id")
                yield pa.RecordBatch.from_arrays([ids.take(pa.array(row)), pa.array(hashes.view(np.int64)), pa.array(weights), pa.nulls(len(row), pa.int64())],
                                                 ["id", "shingle", "weight", "whole"])
                yield pa.RecordBatch.from_arrays([ids, pa.nulls(len(part), pa.int64()), pa.array(np.bincount(row, weights, len(part))), ids],
                                                 ["id", "shingle", "weight", "whole"])

    # a row for each shingle and one for each whole text; those that stay alone in their group tell all
    rows = texts.mapInArrow(run, "id long, shingle long, weight double, whole long")
    alone = rows.groupBy("shingle", "whole").agg(F.count("*").alias("n"), F.min("id").alias("id"), F.min("weight").alias("weight")).where("n = 1")
    whole = F.col("whole").isNotNull()
    return alone.groupBy("id").agg(F.sum(F.when(whole, F.col("weight"))).alias("weight"),
                                   F.sum(F.when(whole, F.col("weight")).otherwise(-F.col("weight"))).alias("shared"))


def difference_sketches(texts: DataFrame) -> DataFrame:
    """``id``, the number ``n`` of shingles with repeats, and ``odd``: a bit for each cell that holds an odd number of them.

    Where the bits of two texts differ, one has a shingle more often than the
    other.  So the texts differ in at least as many shingles as in bits.
    """
    def run(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                hashes, counts, first = shingles(part.column("text"))
                row = np.repeat(np.arange(len(part)), np.diff(first))
                odd = counts % 2 == 1
                cell = row[odd] * SKETCH_BITS + (mix(hashes[odd]) % np.uint64(SKETCH_BITS)).astype(np.int64)
                bits = np.zeros(len(part) * SKETCH_BITS // 64, np.uint64)
                np.bitwise_xor.at(bits, cell // 64, np.uint64(1) << (cell % 64).astype(np.uint64))
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(np.bincount(row, counts, len(part)).astype(np.int64)),
                     pa.ListArray.from_arrays(np.arange(len(part) + 1, dtype=np.int32) * (SKETCH_BITS // 64), bits.view(np.int64))],
                    ["id", "n", "odd"])

    return texts.mapInArrow(run, "id long, n long, odd array<long>")


def _pairs_across_classes(members: DataFrame, texts: DataFrame, idf, similarity: float, folder: str) -> DataFrame:
    """All pairs (a, b) in a common bucket but not in one class, except those whose weights rule out the similarity.

    What two sets share is at most what either shares with anyone.  So a set of
    weight w and shared weight s is similar only to sets of a weight up to its
    reach, s * (1 + 1 / similarity) - w, and each must be in the other's reach.
    Sets that reach the similarity without weights can have a little less with them,
    and the other way round.  Without weights, sets of a and b shingles with a
    similarity of s differ in (a + b) * (1 - s) / (1 + s) of them.
    """
    lowest, highest = (float(f(*idf.value[1], RARE_WEIGHT)) for f in (min, max))
    plain = similarity / (similarity + highest / lowest * (1 - similarity))
    similarity = similarity / (similarity + RARE_WEIGHT * (1 - similarity))
    spark = members.sparkSession
    sizes = members.groupBy("bucket", "root").agg(F.count("*").alias("n"))
    mixed = sizes.groupBy("bucket").agg(F.max_by("root", F.struct("n", "root")).alias("largest"), F.count("*").alias("classes")).where("classes > 1")
    members.join(mixed, "bucket").select("bucket", "id", "root", "largest").write.parquet(f"{folder}/members")
    members = spark.read.parquet(f"{folder}/members")
    texts = texts.join(members.select("id").distinct(), "id", "left_semi")
    weights = shared_weights(texts, idf)
    reach = F.col("shared") * (1 + 1 / similarity) - F.col("weight") * (1 - 1e-9)
    weights = weights.select("id", "weight", reach.alias("reach")).where(F.col("reach") >= F.col("weight") * similarity)
    members.join(weights.join(difference_sketches(texts), "id"), "id").write.parquet(f"{folder}/in-reach")
    members = spark.read.parquet(f"{folder}/in-reach")
    # the largest class of a bucket needs no comparison with itself
    x, y = members.where("root <> largest").alias("x"), members.alias("y")
    differ = " + ".join(f"bit_count(x.odd[{i}] ^ y.odd[{i}])" for i in range(SKETCH_BITS // 64))
    pairs = x.join(y, F.expr("x.bucket = y.bucket and x.root <> y.root and x.weight <= y.reach and y.weight <= x.reach "
                             f"and {differ} <= (x.n + y.n) * {(1 - plain) / (1 + plain) + 1e-9}D"))
    return pairs.select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct()


def connected_classes(edges: DataFrame, folder: str) -> DataFrame:
    """(node, root) for every node of the edges (a, b): the smallest node that it is connected with.

    Each step takes the smallest root among neighbours and then that root's own
    root, so paths shrink by half or more.  Steps are written to the shared folder.
    """
    spark = edges.sparkSession
    both = edges.union(edges.select("b", "a")).distinct()
    both.write.parquet(f"{folder}/edges")
    both = spark.read.parquet(f"{folder}/edges")
    roots = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("root"))
    step = 0
    while True:
        near = both.join(roots, F.col("b") == F.col("node")).groupBy("a").agg(F.min("root").alias("near"))
        moved = roots.join(near, F.col("node") == F.col("a")).select("node", F.least("root", "near").alias("next"), "root")
        up = roots.select(F.col("node").alias("next"), F.col("root").alias("top"))
        moved = moved.join(up, "next").select("node", F.least("next", "top").alias("root"), (F.least("next", "top") < F.col("root")).alias("moved"))
        moved.write.parquet(f"{folder}/roots-{step}")
        moved = spark.read.parquet(f"{folder}/roots-{step}")
        roots, step = moved.drop("moved"), step + 1
        if moved.where("moved").isEmpty():
            return roots


def merge_classes(classes: DataFrame, links: DataFrame, folder: str) -> DataFrame:
    """``classes`` (node, root) after joining those that the links (a, b) connect; a document without a row is its own root.

    Many links between two classes count as one.
    """
    of = lambda side: classes.select(F.col("node").alias(side), F.col("root").alias(f"{side}_root"))
    edges = links.join(of("a"), "a", "left").join(of("b"), "b", "left").select(F.coalesce("a_root", "a").alias("a"), F.coalesce("b_root", "b").alias("b"))
    merged = connected_classes(edges.where("a <> b").distinct(), folder)
    known = classes.union(merged.select("node", "node")).distinct().withColumnRenamed("root", "old")
    merged.select(F.col("node").alias("old"), "root").join(known, "old", "right").select("node", F.coalesce("root", "old").alias("root")).write.parquet(f"{folder}/classes")
    return classes.sparkSession.read.parquet(f"{folder}/classes")


def near_duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id`` and ``class_id``, the smallest doc_id among the documents it is linked with.

    ``docs`` needs ``doc_id`` and ``text``.  Links are transitive.  Texts
    without words, null ones too, are alone in their class.  Rows without a
    doc_id are left out.  Rows that share one count as one document, in the
    lowest of their classes.  Long texts are compared whole, a few at a time.
    """
    spark = docs.sparkSession
    base = job_dir(spark, "near-duplicates")
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("id"), "text")
    idf = spark.sparkContext.broadcast(shingle_weights(docs))
    _sketches(docs, idf).write.parquet(f"{base}/sketches")
    sketches = spark.read.parquet(f"{base}/sketches")
    # equal sets need no comparison: their smallest document stands for them
    contents = sketches.groupBy("content").agg(F.min("id").alias("first"))
    contents.join(sketches, (F.col("first") == F.col("id")) & (contents.content == sketches.content)).select(
        "id", F.explode("bands").alias("bucket")).distinct().write.parquet(f"{base}/all-buckets")
    buckets = spark.read.parquet(f"{base}/all-buckets")
    shared = buckets.groupBy("bucket").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high").select("bucket")
    buckets.join(shared, "bucket").write.parquet(f"{base}/buckets")
    buckets = spark.read.parquet(f"{base}/buckets")
    docs.join(buckets.select("id").distinct(), "id").groupBy("id").agg(F.min("text").alias("text")).write.parquet(f"{base}/texts")
    texts = spark.read.parquet(f"{base}/texts")

    classes, n_texts = spark.createDataFrame([], "node long, root long"), texts.count()
    before = float("inf")
    for turn in count():
        members = buckets.join(classes, F.col("id") == F.col("node"), "left").select("bucket", "id", F.coalesce("root", "id").alias("root"))
        parts = members.groupBy("bucket", "root").agg(F.count("*").alias("n"), F.min_by("id", F.xxhash64(F.lit(turn), "id", "bucket") if turn else F.col("id")).alias("pivot"))
        mixed = parts.groupBy("bucket").agg(F.max_by(F.struct("pivot", "root"), F.struct("n", -F.col("root"))).alias("largest"), F.count("*").alias("classes"),
                                            F.expr("(sum(n) * sum(n) - sum(n * n)) / 2").alias("pairs"))
        mixed.where("classes > 1").write.parquet(f"{base}/mixed-{turn}")
        mixed = spark.read.parquet(f"{base}/mixed-{turn}")
        left = mixed.agg(F.sum("pairs")).first()[0] or 0
        last, before = left <= FEW_PAIRS * n_texts or (turn >= LEAST_ROUNDS and left > before / 2), left
        if last:
            pairs = _pairs_across_classes(members, texts, idf, similarity, f"{base}/rest")
        else:
            pairs = mixed.select("bucket", F.col("largest.pivot").alias("a"), F.col("largest.root").alias("a_root")).join(members, "bucket")
            pairs = pairs.where("a_root <> root").select("a", F.col("id").alias("b")).distinct()
        _similar(pairs, texts, idf, similarity).write.parquet(f"{base}/links-{turn}")
        links = spark.read.parquet(f"{base}/links-{turn}")
        if not links.isEmpty():
            classes = merge_classes(classes, links, f"{base}/classes-{turn}")
        if last:
            break
    found = sketches.join(contents, "content").join(classes, F.col("first") == F.col("node"), "left").groupBy("id").agg(F.min(F.coalesce("root", "first")).alias("root"))
    return docs.select("id").distinct().join(found, "id", "left").select(F.col("id").alias("doc_id"), F.coalesce("root", "id").alias("class_id"))


def duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near duplicates of every document; the first of each class is kept."""
    classes = near_duplicate_classes(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return classes.withColumn("kept", F.col("doc_id") == F.col("class_id"))
