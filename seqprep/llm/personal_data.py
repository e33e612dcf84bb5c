"""Personal data in texts: exact patterns, and a character model for what they miss.

All four kinds contain a digit or an ``@``.  The model therefore reads
overlapping windows around those characters, wherever in a text they are.  A
character's tag comes from the window in which it lies most centrally, so spans
are settled once for the whole text, not per window.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seqprep.llm.batches import annotate, free_name
from seqprep.llm.char_tagger import CharTagger

KINDS = ("email", "ip", "card", "phone")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
#: A match from inside a run of digits would also start at the run's first digit.
IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]+){3}")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
SIGNAL = re.compile("[0-9@]")

WINDOW = 64
STEP = 32
#: Documents with a digit or @ whose windows train the model; its patterns are few and short.
TRAINING_DOCS = 600
TRAINING_WINDOWS = 3000
#: Shortest span that the model may add: eight digits or a short address.
MIN_ADDED = 8


def luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind number, start, end) of every match that passes its check, by kind and start."""
    spans, last = [], 0
    for m in DOMAIN.finditer(text):
        start = m.start()
        while start > last and text[start - 1] in LOCAL:
            start -= 1
        if start < m.start():
            spans.append((0, start, m.end()))
            last = m.end()
    spans += [(1, *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and luhn(digits):
            spans.append((2, *m.span()))
    spans += [(3, *m.span()) for m in PHONE.finditer(text) if 8 <= sum(c.isdigit() for c in m[0]) <= 15]
    return spans


def char_codes(text: str) -> np.ndarray:
    """ASCII characters as they are, digits as one, all others as one."""
    codes = np.minimum(np.frombuffer(text.encode("utf-32-le"), np.uint32), 127).astype(np.int64)
    codes[(codes >= 48) & (codes < 58)] = 48
    return codes


def windows(text: str) -> np.ndarray:
    """Starts of windows on a fixed grid of half a window that hold or border on a digit or @."""
    at = np.fromiter((m.start() for m in SIGNAL.finditer(text)), np.int64)
    cells = np.unique(np.concatenate([at // STEP - 1, at // STEP, at // STEP + 1]) if len(at) else at)
    return np.unique(np.concatenate([cells - 1, cells])) * STEP if len(cells) else cells


def window_chars(codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Characters of each window as a column; 0 beyond the text."""
    at = np.arange(WINDOW)[:, None] + starts
    return np.where((at >= 0) & (at < len(codes)), codes[np.clip(at, 0, len(codes) - 1)], 0)


def model_spans(tagger: CharTagger, text: str) -> list[tuple[int, int, int]]:
    """Spans from the model's tags, each character judged by the window that has it nearest to the middle."""
    starts, codes, spans = windows(text), char_codes(text), []
    middle = np.arange(WINDOW // 4, WINDOW * 3 // 4)
    end_before, kind_before = -1, 0
    for i in range(0, len(starts), 1024):
        part = starts[i:i + 1024]
        tags = tagger.decode(window_chars(codes, part))[middle].T.ravel()
        at = (part[:, None] + middle).ravel()
        for j in np.flatnonzero(tags):
            if at[j] == end_before and tags[j] == kind_before:
                spans[-1][2] += 1
            else:
                spans.append([int(tags[j]) - 1, int(at[j]), int(at[j]) + 1])
            end_before, kind_before = at[j] + 1, tags[j]
    return [tuple(s) for s in spans]


def all_spans(tagger: CharTagger | None, text: str) -> tuple[list, list]:
    """Pattern spans, and these with the model's spans that touch none of them."""
    base = pattern_spans(text)
    taken = np.zeros(len(text) + 1, bool)
    for _, a, b in base:
        taken[a:b] = True
    added = []
    for kind, a, b in model_spans(tagger, text) if tagger else []:
        while a < b and text[a].isspace():
            a += 1
        while a < b and text[b - 1].isspace():
            b -= 1
        if b - a >= MIN_ADDED and SIGNAL.search(text, a, b) and not taken[a:b].any():
            added.append((kind, a, b))
    return base, sorted(base + added)


def train_tagger(docs: DataFrame) -> CharTagger | None:
    """Train on windows of at most ``TRAINING_DOCS`` documents, labelled by the patterns; None without any."""
    rows = docs.select("text").where(F.col("text").rlike("[0-9@]")).distinct().orderBy(F.xxhash64("text")).limit(TRAINING_DOCS)
    chars, tags = [], []
    for (text,) in rows.toLocalIterator():
        label = np.zeros(len(text), np.int64)
        for kind, a, b in pattern_spans(text):
            label[a:b] = kind + 1
        starts = windows(text)[:50]
        chars.append(window_chars(char_codes(text), starts))
        tags.append(window_chars(label, starts))
        if sum(c.shape[1] for c in chars) >= TRAINING_WINDOWS:
            break
    if not chars:
        return None
    tagger = CharTagger(128, len(KINDS) + 1)
    tagger.fit(np.concatenate(chars, axis=1), np.concatenate(tags, axis=1))
    return tagger


def _text_of(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{b}" for k, a, b in spans)


def find_personal_data(docs: DataFrame, tagger: CharTagger | None, keep: list[str] | None = None, result: str = "personal") -> DataFrame:
    """Add a struct column: matches of each kind, a digest of the pattern spans, and all spans.

    ``docs`` needs ``text``; null counts as empty.  Spans are kind:start:end in
    characters, end exclusive, by kind, then start.  No shuffle.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tagger)
    names = [*(f"n_{k}" for k in KINDS), "base_sha256", "spans"]
    kind = pa.struct([(n, pa.int64() if n[:2] == "n_" else pa.string()) for n in names])
    nothing = (0, 0, 0, 0, hashlib.sha256(b"").hexdigest(), "")

    def judge(text: str) -> tuple:
        base, spans = all_spans(shared.value, text)
        counts = [sum(s[0] == k for s in base) for k in range(len(KINDS))]
        return *counts, hashlib.sha256(_text_of(base).encode()).hexdigest(), _text_of(spans)

    def work():
        def run(texts):
            signal = pa.compute.match_substring_regex(texts, "[0-9@]").to_pylist()
            return pa.array([dict(zip(names, judge(texts[i].as_py()) if s else nothing)) for i, s in enumerate(signal)], kind)

        return run

    schema = T.StructType([T.StructField(n, T.LongType() if n[:2] == "n_" else T.StringType()) for n in names])
    return annotate(docs, "text", work, schema, free_name(docs.columns, result), keep)


def personal_data_by_document(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return find_personal_data(docs, train_tagger(docs), keep=["doc_id"]).select("doc_id", "personal.*")
