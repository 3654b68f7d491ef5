"""Importance resampling of texts towards a target distribution.

Word n-grams of the corpus and of the target texts are counted in hashed buckets. A bucket that the
target holds more often than the corpus has a positive gain, and a text's weight is the sum of the
gains of all its n-grams. Texts are then drawn without replacement by weight plus Gumbel noise.

Weights are summed bit by bit: a text's bucket counts become bit planes of one bit per bucket, the
gains likewise, and the number of bits that two planes share counts for the product of their powers
of two. That gives exact integers with a few word-wide operations per text, however long it is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casework.functions.relational import number_rows
from casework.llm.ngrams import ngram_hashes
from casework.sources import storage

BUCKETS = 10_000
#: Length of an array with a place per bucket: full words of 64 bits.
PLACES = -(-BUCKETS // 64) * 64
LONGEST = 3
#: Gains are logarithms in units of this fraction, rounded down.
UNIT = 1000
#: Keeps digits, lower-cased letters and all that is not ASCII; anything else parts words.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
                   for b in range(256))
WEIGHED = "struct<n_words: bigint, n_features: bigint, weight: bigint>"


def text_buckets(text: bytes | None) -> tuple[int, np.ndarray]:
    """Number of words of a text, and the bucket of each of its n-grams."""
    words = (text or b"").translate(WORD_BYTES).split()
    return len(words), ngram_hashes(words, LONGEST) % np.uint32(BUCKETS)


def bit_planes(numbers: np.ndarray, planes: int) -> np.ndarray:
    """The lowest ``planes`` bits of each number (two's complement), one row of 64-bit words per bit."""
    return np.array([np.packbits(numbers & (1 << i) != 0) for i in range(planes)]).view(np.uint64)


class GainPlanes:
    """The gains of all buckets as bit planes. The top plane holds the signs and counts negative."""

    def __init__(self, gains: np.ndarray):
        size = int(np.abs(gains).max(initial=0)).bit_length() + 1
        self.planes = bit_planes(gains, size)
        self.values = np.left_shift(1, np.arange(size))
        self.values[-1] *= -1

    def weight(self, buckets: np.ndarray) -> int:
        """Sum of the gains of ``buckets``, repeats included."""
        counts = np.bincount(buckets, minlength=PLACES)
        total = 0
        for i, plane in enumerate(bit_planes(counts, int(counts.max()).bit_length())):
            shared = np.bitwise_count(self.planes & plane).sum(axis=1, dtype=np.int64)
            total += int(shared @ self.values) << i
        return total


def bucket_counts(texts: DataFrame, text_col: str = "text") -> np.ndarray:
    """N-grams of all texts per bucket. Every task sends at most one number per bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(PLACES, np.int64)
        for batch in batches:
            for text in batch.column(0):
                total += np.bincount(text_buckets(text.as_py())[1], minlength=PLACES)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], names=["bucket", "n"])

    found = np.zeros(PLACES, np.int64)
    rows = texts.select(F.col(text_col).cast("binary")).mapInArrow(count, "bucket long, n long").groupBy(
        "bucket").agg(F.sum("n").alias("n")).collect()
    for row in rows:
        found[row.bucket] = row.n
    return found


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Logarithm of how much likelier each bucket is in the target, with one more n-gram in every bucket."""
    above = (target + 1.0) * (corpus.sum() + float(BUCKETS))
    below = (corpus + 1.0) * (target.sum() + float(BUCKETS))
    return np.floor(UNIT * np.log(above / below)).astype(np.int64)


def weigh(docs: DataFrame, target: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``n_words``, ``n_features`` (n-grams, repeats counted) and ``weight``, higher for
    texts like those of ``target``, which has the same text column.

    NULL and empty texts have no n-grams and weigh 0; repeated rows are kept and weigh alike. An empty
    target or corpus counts as one that holds every bucket equally. Input columns with one of these
    names are replaced.
    """
    gains = bucket_gains(bucket_counts(docs, text_col), bucket_counts(target, text_col))

    @F.arrow_udf(WEIGHED)
    def weighed(texts: pa.Array) -> pa.Array:
        planes = GainPlanes(gains)
        rows = []
        for text in texts:
            words, buckets = text_buckets(text.as_py())
            rows.append((words, len(buckets), planes.weight(buckets)))
        columns = list(zip(*rows)) or [()] * 3
        return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], ["n_words", "n_features", "weight"])

    added = ["n_words", "n_features", "weight"]
    kept = [c for c in docs.columns if c not in added]
    return docs.select(*kept, weighed(F.col(text_col).cast("binary")).alias("_weighed")).select(*kept, "_weighed.*")


def draw(weighed: DataFrame, percent: int = 5, min_words: int = 20, seed: int = 42, id_col: str = "doc_id") -> DataFrame:
    """The rows of ``weigh`` with ``score`` and ``rank``: 1 for the first text drawn, NULL for texts not drawn.

    Of the texts with at least ``min_words`` words, ``percent`` percent (rounded down) with the highest
    scores are drawn, ties to the smaller id. A score is the weight plus Gumbel noise from a hash of
    seed and id, so the same input gives the same draw. Rows that share an id share their noise, and a
    NULL id counts as an empty one.
    """
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256), 1, 8)
    chance = (F.conv(digits, 16, 10).cast("double") + 0.5) / F.lit(2.0**32)
    noise = F.floor(F.lit(-float(UNIT)) * F.log(-F.log(chance)))
    kept = [c for c in weighed.columns if c not in ("score", "rank")]
    scored = weighed.select(*kept, (F.col("weight") + noise).alias("score"), (F.col("n_words") >= min_words).alias("_long"))
    scored = storage.write_snapshot(scored, storage.new_run_dir(weighed.sparkSession, "importance"))
    drawn = scored.filter("_long").count() * percent // 100
    placed = number_rows(scored, [F.desc("_long"), F.desc("score"), F.col(id_col)], name="_place", kind="long")
    return placed.select(*kept, "score", F.when(F.col("_long") & (F.col("_place") <= drawn), F.col("_place")).alias("rank"))
