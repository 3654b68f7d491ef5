"""Quality of texts by logistic regression over hashed word n-grams.

Words and runs of punctuation, alone and in pairs, are hashed into a fixed number of features; a text's
score is the dot product of its features with the model's weights. Weights are learned by
follow-the-regularised-leader updates, one text at a time, which leave most of them at zero.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casework.llm.ngrams import ngram_hashes

#: Labelled texts a model is fitted on, at most about; they are chosen by a hash of their id.
SAMPLE_DOCS = 20_000
#: Labelled texts of one task. Each task learns a model of its own and their weights are averaged.
SHARD_DOCS = 4_000
#: Times that a task goes through its texts.
PASSES = 4
FEATURE_BITS = 18
LONGEST = 2
TOKEN = re.compile(rb"[A-Za-z0-9\x80-\xff]+|[^A-Za-z0-9\x80-\xff\s]+")
#: Stands for a token that equals one of the two before it, so repetition looks alike in all words.
AGAIN = b"="
#: Learning rate and its offset, and the pull of weights to exactly zero.
RATE, OFFSET, SPARSITY = 1.0, 1.0, 0.1


def text_features(text: bytes | None) -> tuple[np.ndarray, np.ndarray]:
    """Numbers and values of a text's features, as a vector of length one. Feature 0 is the same in
    every text."""
    tokens = TOKEN.findall(text or b"")
    tokens = [AGAIN if t == a or t == b else t for t, a, b in zip(tokens, [b"", *tokens], [b"", b"", *tokens])]
    held, counts = np.unique(ngram_hashes(tokens, LONGEST) >> np.uint32(32 - FEATURE_BITS), return_counts=True)
    values = np.log1p(counts)
    values /= np.sqrt(np.square(values).sum()) or 1.0
    return np.append(held.astype(np.int64) + 1, 0), np.append(values, 1.0)


class Leader:
    """Weights of a logistic regression under follow-the-regularised-leader updates."""

    def __init__(self) -> None:
        self.pull = np.zeros((1 << FEATURE_BITS) + 1)
        self.steps = np.zeros_like(self.pull)

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        pull, steps = self.pull[at], self.steps[at]
        return np.where(np.abs(pull) > SPARSITY, (np.sign(pull) * SPARSITY - pull) * RATE / (OFFSET + np.sqrt(steps)), 0.0)

    def learn(self, features: np.ndarray, values: np.ndarray, label: int) -> None:
        weights = self.weights(features)
        slope = (chance(weights @ values) - label) * values
        steps = self.steps[features]
        after = steps + slope * slope
        self.pull[features] += slope - (np.sqrt(after) - np.sqrt(steps)) / RATE * weights
        self.steps[features] = after


def chance(total: np.ndarray | float) -> np.ndarray | float:
    return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


@dataclass(frozen=True)
class QualityModel:
    """The weight of every feature."""

    weights: np.ndarray


def fit(docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS, id_col: str = "doc_id",
        text_col: str = "text") -> QualityModel:
    """Learns from the labelled rows (``id_col``, ``quality`` 0 or 1; others are skipped), of which at
    most about ``sample_docs`` are read. Without labels every text scores 0.5."""
    known = labels.filter(F.col("quality").isin(0, 1)).select(id_col, F.col("quality").cast("int").alias("_quality"))
    count = known.count()
    share = min(1.0, sample_docs / max(1, count))
    shards = max(1, round(share * count / SHARD_DOCS))
    place = F.pmod(F.xxhash64(id_col), F.lit(1_000_000))
    # The sample's size is bounded, so it may be sent to every task.
    sample = F.broadcast(known.filter(place < int(share * 1_000_000)))
    texts = docs.join(sample, id_col).select(
        F.pmod(F.xxhash64(id_col, F.lit(1)), F.lit(shards)).alias("shard"), F.xxhash64(id_col, F.lit(2)).alias("order"),
        F.col(text_col).cast("binary").alias("text"), F.col("_quality").alias("quality"))

    def learn(table: pa.Table) -> pa.Table:
        table = table.sort_by([("order", "ascending"), ("text", "ascending")])
        rows = [(*text_features(t.as_py()), y) for t, y in zip(table["text"], table["quality"].to_pylist())]
        leader = Leader()
        for _ in range(PASSES):
            for row in rows:
                leader.learn(*row)
        weights = leader.weights()
        held = np.flatnonzero(weights)
        return pa.table({"feature": held, "weight": weights[held]})

    weights = np.zeros((1 << FEATURE_BITS) + 1)
    learned = texts.groupBy("shard").applyInArrow(learn, "feature long, weight double")
    for row in learned.groupBy("feature").agg(F.sum("weight").alias("weight")).collect():
        weights[row.feature] = row.weight / shards
    return QualityModel(weights)


def score(docs: DataFrame, model: QualityModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``score``, from 0 to 1 and higher for good texts, and ``predicted``, 1 from a score
    of 0.5.

    NULL and empty texts share the score of a text without features. Rows, repeated ones included, are
    kept, and input columns named ``score`` or ``predicted`` are replaced.
    """
    weights = model.weights.astype(np.float32)

    @F.arrow_udf(T.DoubleType())
    def scored(texts: pa.Array) -> pa.Array:
        totals = []
        for text in texts:
            features, values = text_features(text.as_py())
            totals.append(weights[features] @ values)
        return pa.array(chance(np.array(totals, np.float64)))

    kept = [c for c in docs.columns if c not in ("score", "predicted")]
    return docs.select(*kept, scored(F.col(text_col).cast("binary")).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))
