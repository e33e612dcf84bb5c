"""Toxicity by a chain of linear models over word beginnings.

A document's features are its distinct words, each as a whole and by its first
four and six bytes, so unseen endings of a known stem still count.  The chain
predicts one category after another; every later model also sees the earlier
categories' probabilities.  In training those come from models that didn't
see the document (out-of-fold), so a later model learns how far to trust them.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seqprep.llm.batches import annotate, free_name
from seqprep.llm.words import LOWER, mix, split_words, text_bytes, word_hashes

#: Prediction order.  A text of low quality is rarely labelled toxic, so quality informs toxicity.
CATEGORIES = ("quality", "toxic")
BEGINNINGS = (4, 6, 1 << 20)
FEATURES = 1 << 20
#: Labelled documents used for training; a linear model over words gains little from more.
TRAINING_DOCS = 4000
FOLDS = 3
SPARSITY = 1e-3
STEPS = 80
#: Features of fewer training documents are left out.
MIN_DOCS = 3
#: Under one half, as toxic documents are rare and a missed one costs more than a second look.
THRESHOLD = 0.2

#: Lower case, with ASCII punctuation as white space.
FOLD = LOWER.copy()
FOLD[[c for c in range(128) if not chr(c).isalnum()]] = 32


def word_features(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of each document's distinct words, and the first entry of each document."""
    data, offsets = text_bytes(text)
    data = FOLD[data]
    starts, ends, first = split_words(data, offsets)
    row = np.repeat(np.arange(len(text), dtype=np.uint64), np.diff(first))
    whole = word_hashes(data, starts, ends)
    new = ~pd.Series(whole ^ mix(row + np.uint64(1))).duplicated().to_numpy()
    starts, ends = starts[new], ends[new]
    parts = [word_hashes(data, starts, np.minimum(ends, starts + n)) + np.uint64(n) for n in BEGINNINGS]
    features = (mix(np.stack(parts, axis=1)) % np.uint64(FEATURES)).astype(np.int32).ravel()
    return features, np.concatenate([[0], np.cumsum(new)])[first] * len(BEGINNINGS)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def row_sums(weights: np.ndarray, features: np.ndarray, first: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0.0], np.cumsum(weights[features], dtype=np.float64)])
    return total[first[1:]] - total[first[:-1]]


class LinearModel:
    """Logistic regression with an L1 penalty on the word weights, fitted by proximal AdaGrad steps."""

    def __init__(self, features: np.ndarray, first: np.ndarray, earlier: np.ndarray, y: np.ndarray):
        common = np.bincount(features, minlength=1) >= MIN_DOCS
        row = np.repeat(np.arange(len(y)), np.diff(first))[common[features]]
        used, column = np.unique(features[common[features]], return_inverse=True)
        w, gw = np.zeros(len(used)), np.full(len(used), 1e-4)
        dense = np.column_stack([np.ones(len(y)), earlier])
        b, gb = np.zeros(dense.shape[1]), np.full(dense.shape[1], 1e-8)
        # start at the category's share of the labels, so that a text of few or no known words is judged by it
        b[0] = np.log((y.sum() + 0.5) / (len(y) - y.sum() + 0.5)) if len(y) else -30
        for _ in range(STEPS if len(y) else 0):
            error = (sigmoid(np.bincount(row, w[column], len(y)) + dense @ b) - y) / len(y)
            grad = np.bincount(column, error[row], len(used))
            gw += grad ** 2
            rate = 0.3 / np.sqrt(gw)
            w = w - rate * grad
            w = np.sign(w) * np.maximum(np.abs(w) - rate * SPARSITY, 0)
            grad = error @ dense
            gb += grad ** 2
            b -= 0.3 / np.sqrt(gb) * grad
        self.bias = b
        self.used, self.weights = used[w != 0], w[w != 0].astype(np.float32)

    def predict(self, features: np.ndarray, first: np.ndarray, earlier: np.ndarray) -> np.ndarray:
        weights = np.zeros(FEATURES, np.float32)
        weights[self.used] = self.weights
        return sigmoid(row_sums(weights, features, first) + self.bias[0] + earlier @ self.bias[1:])


def _rows(features: np.ndarray, first: np.ndarray, keep: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    n = np.diff(first)
    return features[np.repeat(keep, n)], np.concatenate([[0], np.cumsum(n[keep])])


def train_chain(features: np.ndarray, first: np.ndarray, labels: np.ndarray) -> list[LinearModel]:
    """One model per column of ``labels``; the fold of a document is its row number modulo FOLDS."""
    fold, chain = np.arange(len(labels)) % FOLDS, []
    earlier = np.zeros((len(labels), 0))
    for k in range(labels.shape[1]):
        y = labels[:, k]
        chain.append(LinearModel(features, first, earlier, y))
        if k + 1 < labels.shape[1]:
            p = np.zeros(len(y))
            for f in range(FOLDS):
                model = LinearModel(*_rows(features, first, fold != f), earlier[fold != f], y[fold != f])
                p[fold == f] = model.predict(*_rows(features, first, fold == f), earlier[fold == f])
            earlier = np.column_stack([earlier, p])
    return chain


def predict_chain(chain: list[LinearModel], features: np.ndarray, first: np.ndarray) -> np.ndarray:
    earlier = np.zeros((len(first) - 1, 0))
    for model in chain:
        earlier = np.column_stack([earlier, model.predict(features, first, earlier)])
    return earlier


def fit_toxicity(docs: DataFrame, labels: DataFrame, categories: tuple[str, ...] = CATEGORIES) -> list[LinearModel]:
    """Train the chain on at most ``TRAINING_DOCS`` labelled documents, chosen by a hash of their ids.

    Rows with a null label or id are left out.  Without any labelled document
    no text is known to be toxic, and every probability is next to 0.
    """
    chosen = labels.select("doc_id", *[F.col(c).cast("double").alias(c) for c in categories]).dropna().dropDuplicates(["doc_id"])
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCS)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def run(batches):
        for batch in batches:
            features, first = word_features(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.ListArray.from_arrays(first.astype(np.int32), features),
                                              *(batch.column(c) for c in categories)], ["doc_id", "features", *categories])

    schema = T.StructType([rows.schema["doc_id"], T.StructField("features", T.ArrayType(T.IntegerType())),
                           *(T.StructField(c, T.DoubleType()) for c in categories)])
    table = rows.mapInArrow(run, schema).toArrow().sort_by("doc_id").combine_chunks()
    n = np.asarray(pa.compute.list_value_length(table["features"]))
    first = np.concatenate([[0], np.cumsum(n)]).astype(np.int64)
    features = np.asarray(pa.compute.list_flatten(table["features"]))
    return train_chain(features, first, np.column_stack([np.asarray(table[c]) for c in categories]))


def score_toxicity(docs: DataFrame, chain: list[LinearModel], categories: tuple[str, ...] = CATEGORIES,
                   keep: list[str] | None = None, result: str = "toxicity") -> DataFrame:
    """Add a struct column with the probability of each category; no shuffle.

    ``docs`` needs ``text``.  Null and empty texts have about the
    categories' shares of the labels as probabilities.
    """
    shared = docs.sparkSession.sparkContext.broadcast(chain)
    kind = pa.struct([(c, pa.float64()) for c in categories])

    def work():
        models = shared.value

        def score(text):
            p = predict_chain(models, *word_features(text))
            return pa.StructArray.from_arrays([pa.array(p[:, k]) for k in range(len(categories))], fields=list(kind))

        return score

    types = T.StructType([T.StructField(c, T.DoubleType()) for c in categories])
    return annotate(docs, "text", work, types, free_name(docs.columns, result), keep)


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probabilities of every document and whether it counts as toxic."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    chain = fit_toxicity(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    scored = score_toxicity(docs, chain, keep=["doc_id"])
    return scored.select("doc_id", F.col("toxicity.toxic").alias("probability"), (F.col("toxicity.toxic") >= THRESHOLD).alias("toxic"),
                         F.col("toxicity.quality").alias("quality_probability"))
