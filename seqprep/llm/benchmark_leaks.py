"""Finding benchmark questions and answers inside documents.

All windows of ten consecutive item words go into one Aho-Corasick automaton
over word numbers.  Each document is normalised and scanned once; a match is
mapped back to its words and to character offsets in the original text.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seqprep.llm.batches import annotate, free_name

WINDOW_WORDS = 10
#: Words of benchmark text in one automaton; a larger benchmark is scanned in several passes.
BLOCK_WORDS = 2_000_000

#: ASCII letters in lower case; every other ASCII character but digits becomes a space.
FOLD = {c: " " for c in range(128) if not chr(c).isalnum()} | {c: chr(c).lower() for c in range(65, 91)}
BYTES = bytes(ord(FOLD.get(c, chr(c))) if c < 128 else c for c in range(256))
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

SPAN = T.StructType([
    T.StructField("item_id", T.LongType()), T.StructField("first_word", T.LongType()), T.StructField("end_word", T.LongType()),
    T.StructField("start", T.LongType()), T.StructField("end", T.LongType()),
])
RESULT = T.StructType([
    T.StructField("n_words", T.LongType()), T.StructField("n_hit", T.LongType()), T.StructField("n_items", T.LongType()),
    T.StructField("items_sha256", T.StringType()), T.StructField("contaminated", T.BooleanType()),
    T.StructField("spans", T.ArrayType(SPAN)),
])


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(BYTES).split()


def item_blocks(benchmark: DataFrame, window: int) -> Iterator[dict[tuple[bytes, ...], set]]:
    """Windows of the benchmark with the items that hold them, in blocks of bounded size."""
    block, size = {}, 0
    for item, text in benchmark.select(F.col("item_id").cast("long"), "text").toLocalIterator():
        words = words_of(text)
        for i in range(max(len(words) - window, 0) + 1 if words else 0):
            block.setdefault(tuple(words[i:i + window]), set()).add(item)
        size += len(words)
        if size >= BLOCK_WORDS:
            yield block
            block, size = {}, 0
    yield block


def _scanner(block: dict[tuple[bytes, ...], set]):
    numbers: dict[bytes, int] = {}
    automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
    for window, items in block.items():
        automaton.add_word(tuple(numbers.setdefault(w, len(numbers) + 1) for w in window), (len(window), sorted(items, key=str)))
    if block:
        automaton.make_automaton()

    def scan(text: str | None) -> tuple[int, list[tuple]]:
        """Number of words, and the maximal runs of matched words of each item."""
        words = words_of(text)
        if not block or not words:
            return len(words), []
        runs: dict[int | None, list[list[int]]] = {}
        for end, (n, items) in automaton.iter(tuple([numbers.get(w, 0) for w in words])):
            for item in items:
                own = runs.setdefault(item, [])
                while own and own[-1][1] >= end + 1 - n:
                    n = max(n, end + 1 - own.pop()[0])
                own.append([end + 1 - n, end + 1])
        if not runs:
            return len(words), []
        at = [m.span() for m in WORD.finditer(text)]
        return len(words), [(item, a, b, at[a][0], at[b - 1][1]) for item, own in runs.items() for a, b in own]

    return scan


def _verdict(n_words: int, spans: list[tuple]) -> tuple:
    hit = np.zeros(n_words, bool)
    for _, a, b, _, _ in spans:
        hit[a:b] = True
    items = sorted({str(s[0]) for s in spans if s[0] is not None})
    return n_words, int(hit.sum()), len(items), hashlib.sha256(",".join(items).encode()).hexdigest(), bool(spans), spans


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, keep: list[str] | None = None,
                        result: str = "leaks") -> DataFrame:
    """Add a struct column with the benchmark text found in each document.

    ``docs`` needs ``text``; ``benchmark`` needs ``item_id`` and ``text``.  A
    window is ``window`` consecutive item words; a shorter item is one window.
    ``spans`` gives each item's maximal matched runs in words and in
    characters of the original text, ends exclusive.  Null and empty texts
    have no words; items without words match nothing; an item without an id
    marks words but isn't counted.  No shuffle: the benchmark's windows are
    sent to the tasks in blocks of at most ``BLOCK_WORDS`` words and one item,
    each with a pass of its own.
    """
    keep = docs.columns if keep is None else keep
    name = free_name(docs.columns, result)
    blocks = item_blocks(benchmark, window)
    docs = annotate(docs, "text", _first_pass(docs, next(blocks)), RESULT, name, [*dict.fromkeys([*keep, "text"])])
    for block in blocks:
        docs = _next_pass(docs, name, block)
    return docs.select(*[f"`{c}`" for c in keep], name)


ARROW = pa.struct([
    ("n_words", pa.int64()), ("n_hit", pa.int64()), ("n_items", pa.int64()), ("items_sha256", pa.string()), ("contaminated", pa.bool_()),
    ("spans", pa.list_(pa.struct([(f.name, pa.int64()) for f in SPAN]))),
])


def _first_pass(docs: DataFrame, block: dict):
    shared = docs.sparkSession.sparkContext.broadcast(block)

    def work():
        scan = _scanner(shared.value)
        return lambda texts: pa.array([_verdict(*scan(t)) for t in texts.to_pylist()], ARROW)

    return work


def _next_pass(docs: DataFrame, name: str, block: dict) -> DataFrame:
    """Scan for a further block of items and join its spans to those found before."""
    shared = docs.sparkSession.sparkContext.broadcast(block)

    def run(batches):
        scan = _scanner(shared.value)
        for batch in batches:
            found = []
            for text, old in zip(batch.column("text").to_pylist(), batch.column(name).to_pylist()):
                n, spans = scan(text)
                found.append(_verdict(n, [tuple(s.values()) for s in old["spans"]] + spans))
            yield batch.set_column(batch.schema.get_field_index(name), name, pa.array(found, ARROW))

    return docs.mapInArrow(run, docs.schema)


def leaks_by_document(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document repeat benchmark items, and which items."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    return find_benchmark_text(docs, benchmark, keep=["doc_id"]).select("doc_id", "leaks.*")
