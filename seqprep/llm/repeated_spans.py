"""Removal of long word spans that an earlier document already holds.

The corpus is read as a de Bruijn graph over words: every run of ``ANCHOR``
words is an edge.  A window of ``span`` words is filed under the edge in it
with the smallest hash, so equal windows always meet under the same edge, and
neighbouring windows mostly share one.  The windows of one document that
follow each other under one edge form a path, stored as one row whatever its
length.

1. Edges that only one document has are dropped; this leaves the repeats.
2. Paths with equal content collapse by a join; all but the smallest document
   of each path lose it whole.
3. Where an edge has several different paths the graph branches: the texts
   meet or part inside the path.  Only there the source coordinates are used
   to read the words again and to compare single windows.

Every shuffle before the last step carries numbers, not text.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seqprep.llm.batches import slices
from seqprep.llm.words import run_hashes, split_words, text_bytes, word_hashes
from seqprep.session import job_dir

ANCHOR = 10
SPAN = 50
LAST = (1 << 63) - 1


def _sliding_min(x: np.ndarray, n: int) -> np.ndarray:
    size = 1
    while size * 2 <= n:
        x = np.minimum(x[:-size], x[size:])
        size *= 2
    return np.minimum(x[:len(x) - (n - size)], x[n - size:])


def _windows(text: pa.Array, span: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes, window hashes and first word of each row; windows may cross rows."""
    data, offsets = text_bytes(text)
    starts, ends, first = split_words(data, offsets)
    words = word_hashes(data, starts, ends)
    return words, run_hashes(words, span), first


def path_rows(text: pa.Array, span: int = SPAN, anchor: int = ANCHOR) -> dict[str, np.ndarray]:
    """One entry per path: its row, first window, number of windows, edge hash and content hash."""
    words, windows, first = _windows(text, span)
    length = np.diff(first)
    row = np.repeat(np.arange(len(length)), np.maximum(length - span + 1, 0))
    if len(row) == 0:
        return {k: np.zeros(0, np.int64) for k in ("row", "start", "n", "edge", "path")}
    at = np.arange(len(row)) - np.searchsorted(row, row) + first[row]
    edge = _sliding_min(run_hashes(words, anchor), span - anchor + 1)[at]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (edge[1:] != edge[:-1])
    begin = np.flatnonzero(new)
    n = np.diff(np.append(begin, len(row)))
    return {"row": row[begin], "start": at[begin] - first[row[begin]], "n": n, "edge": edge[begin].view(np.int64),
            "path": np.add.reduceat(windows[at], begin).view(np.int64)}


def _paths(docs: DataFrame, span: int) -> DataFrame:
    def run(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                p = path_rows(part.column("text"), span)
                row = pa.array(p["row"])
                yield pa.RecordBatch.from_arrays(
                    [part.column("id").take(row), part.column("key").take(row), pa.array(p["start"].astype(np.int32)),
                     pa.array(p["n"].astype(np.int32)), pa.array(p["edge"]), pa.array(p["path"])],
                    ["id", "key", "start", "n", "edge", "path"])

    return docs.mapInArrow(run, "id long, key long, start int, n int, edge long, path long")


def _branch_windows(texts: DataFrame, span: int) -> DataFrame:
    """The distinct windows, with their places, of each document's listed paths."""
    def run(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                _, windows, first = _windows(part.column("text"), span)
                spans = part.column("spans")
                row = np.repeat(np.arange(len(part)), np.diff(spans.offsets.to_numpy()))
                flat = spans.flatten()
                start, n = flat.field("start").to_numpy(), flat.field("n").to_numpy()
                place = np.repeat(start - (np.cumsum(n) - n), n) + np.arange(n.sum())
                row = np.repeat(row, n)
                take = pa.array(row)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id").take(take), part.column("key").take(take), pa.array(place.astype(np.int32)),
                     pa.array(windows[first[row] + place].view(np.int64))], ["id", "key", "start", "window"])

    return texts.mapInArrow(run, "id long, key long, start int, window long")


RESULT = T.StructType([
    T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType()),
    T.StructField("kept", T.StringType()), T.StructField("kept_sha256", T.StringType()),
])


def _cut(text: pa.Array, spans: pa.Array, span: int, with_text: bool) -> pa.Array:
    data, offsets = text_bytes(text)
    starts, ends, first = split_words(data, offsets)
    raw = data.tobytes()
    out = []
    for i, cuts in enumerate(spans.to_pylist()):
        n = int(first[i + 1] - first[i])
        keep = np.ones(n + 1, np.int64)
        if cuts:
            change = np.zeros(n + 1, np.int64)
            np.add.at(change, [c["start"] for c in cuts], 1)
            np.add.at(change, [c["start"] + c["n"] + span - 1 for c in cuts], -1)
            keep = np.cumsum(change) == 0
        at = np.flatnonzero(keep[:n]) + first[i]
        kept = b" ".join([raw[a:b] for a, b in zip(starts[at].tolist(), ends[at].tolist())])
        out.append((n, n - len(at), kept.decode() if with_text else None, hashlib.sha256(kept).hexdigest()))
    n_words, n_removed, kept, digest = zip(*out)
    return pa.StructArray.from_arrays(
        [pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.string()), pa.array(digest)],
        ["n_words", "n_removed", "kept", "kept_sha256"])


def remove_repeated_spans(docs: DataFrame, span: int = SPAN, with_text: bool = True) -> DataFrame:
    """Per document: its words, how many were removed, the kept text and its SHA-256.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A word
    goes if a window of ``span`` words around it also starts in a document
    with a smaller ``doc_id``.  All windows are judged on the input.  Words are
    compared exactly as written; kept words are joined by one space.  A null
    text has no words, a null ``doc_id`` counts as the largest, and rows
    repeated under one ``doc_id`` never remove words from each other.
    """
    spark = docs.sparkSession
    base = job_dir(spark, "repeated-spans")
    docs = docs.select(F.coalesce("doc_id", F.lit(LAST)).alias("id"), F.coalesce("text", F.lit("")).alias("text"),
                       F.col("doc_id").isNull().alias("no_id"))
    docs = docs.withColumn("key", F.xxhash64("text"))
    _paths(docs.select("id", "key", "text"), span).write.parquet(f"{base}/paths")
    paths = spark.read.parquet(f"{base}/paths")

    edges = paths.groupBy("edge").agg(F.min("id").alias("lowest"), F.max("id").alias("highest"))
    edges = edges.where("lowest < highest").drop("highest")
    paths.join(edges, "edge").write.parquet(f"{base}/shared")
    shared = spark.read.parquet(f"{base}/shared")
    owners = shared.groupBy("path").agg(F.min("id").alias("owner"))
    shared = shared.join(owners, "path")
    whole = shared.where("owner < id").select("id", "key", "start", "n")

    firsts = shared.where("owner = id")
    branching = firsts.where("lowest < id").select("edge").distinct()
    spans = firsts.join(branching, "edge", "left_semi").groupBy("id", "key").agg(F.collect_list(F.struct("start", "n")).alias("spans"))
    texts = docs.select("id", "key", "text", "no_id")
    _branch_windows(texts.join(spans, ["id", "key"]).select("id", "key", "text", "spans"), span).write.parquet(f"{base}/windows")
    windows = spark.read.parquet(f"{base}/windows")
    first = windows.groupBy("window").agg(F.min("id").alias("owner"), F.max("id").alias("highest")).where("owner < highest")
    single = windows.join(first, "window").where("owner < id").select("id", "key", "start", F.lit(1).alias("n"))

    cuts = whole.unionByName(single).groupBy("id", "key").agg(F.collect_list(F.struct("start", "n")).alias("cuts"))
    marked = texts.join(cuts, ["id", "key"], "left").select(F.expr("if(no_id, null, id)").alias("doc_id"), "text", "cuts")

    def run(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                done = _cut(part.column("text"), part.column("cuts"), span, with_text)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *done.flatten()], ["doc_id", *RESULT.names])

    return marked.mapInArrow(run, T.StructType([T.StructField("doc_id", T.LongType()), *RESULT.fields]))


def remaining_text_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document once spans of 50 words or more that repeat earlier ones are removed."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return remove_repeated_spans(docs, with_text=False).drop("kept")
