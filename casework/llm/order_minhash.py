"""Document fingerprints by Order MinHash.

Every k-mer of a text counts once per occurrence. For each of ``SLOTS`` hash orders the
``TUPLE`` smallest k-mers are selected, put back into text order and hashed as a tuple, so two
texts agree in a slot only when they share the k-mers and their order. The share of equal slots
follows edit distance, not just shared vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casework.llm.shingles import mix

KMER = 8
TUPLE = 2
SLOTS = 64
#: Hexadecimal digits of one slot.
DIGITS = 4
#: Bits of a packed position; texts with more k-mers are sorted unpacked.
POSITION_BITS = np.uint64(24)
#: K-mers ranked at once, so that their ranks in all orders stay in the processor's cache.
BLOCK = 2048
#: Hash order j ranks k-mers by their 32-bit hash times the j-th of these odd numbers.
ORDERS = (mix(np.arange(1, SLOTS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
          >> np.uint64(32)).astype(np.uint32) | np.uint32(1)


def _kmer_hashes(text: str) -> np.ndarray:
    """Hash of each ``KMER`` consecutive code points; a shorter text is padded to one k-mer."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64) + np.uint64(1)
    if len(codes) < KMER:
        codes = np.pad(codes, (0, KMER - len(codes)))
    width, h = 1, codes * np.uint64(0x9E3779B97F4A7C15)
    while width < KMER:  # joins neighbouring halves; KMER is a power of two
        h = h[:-width] * np.uint64(0xD6E8FEB86659FD93) + h[width:]
        h ^= h >> np.uint64(29)
        width *= 2
    return mix(h)


def _numbered(kmers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash and the position of every k-mer occurrence; occurrences of one k-mer are numbered in
    text order and have different hashes."""
    n = len(kmers)
    ids = kmers >> POSITION_BITS
    if n >> int(POSITION_BITS):
        place = np.argsort(ids, kind="stable")
        ids = ids[place]
    else:
        packed = np.sort(ids << POSITION_BITS | np.arange(n, dtype=np.uint64))
        ids, place = packed >> POSITION_BITS, packed & np.uint64((1 << int(POSITION_BITS)) - 1)
    first = np.flatnonzero(np.concatenate(([True], ids[1:] != ids[:-1])))
    if len(first) < n:
        occurrence = np.arange(n) - np.repeat(first, np.diff(np.append(first, n)))
        ids = ids + occurrence.astype(np.uint64) * np.uint64(0xA0761D6478BD642F)
    return mix(ids), place


def fingerprint(text: str | None) -> str:
    """The text's fingerprint as hexadecimal digits; NULL counts as the empty text."""
    hashes, place = _numbered(_kmer_hashes(text or ""))
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    slots, picked, ranks = np.arange(SLOTS), [], []
    for at in range(0, len(short), BLOCK):
        ranked = short[at:at + BLOCK] * ORDERS[:, None]
        for _ in range(TUPLE):
            least = ranked.argmin(axis=1)
            picked.append(at + least)
            ranks.append(ranked[slots, least])
            ranked[slots, least] = np.iinfo(np.uint32).max
    best = np.argsort(np.stack(ranks), axis=0, kind="stable")[:TUPLE]
    chosen = np.take_along_axis(np.stack(picked), best, axis=0)
    chosen = np.take_along_axis(chosen, np.argsort(place[chosen], axis=0, kind="stable"), axis=0)  # text order
    slot = np.zeros(SLOTS, np.uint64)
    for row in chosen:
        slot = mix(slot * np.uint64(3) + hashes[row])
    return (slot >> np.uint64(64 - 4 * DIGITS)).astype(">u2").tobytes().hex()


def fingerprints(docs: DataFrame, text_cols: Sequence[str]) -> DataFrame:
    """The rows of ``docs`` with each column of ``text_cols`` replaced by its fingerprint.

    NULL and empty texts share one fingerprint, equal texts always have equal ones, and
    repeated rows are kept.
    """
    names = docs.columns
    places = [names.index(c) for c in text_cols]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = lru_cache(maxsize=8)(fingerprint)  # neighbouring rows and columns may share a text
        for batch in batches:
            columns = batch.columns
            rows = [[of(t.as_py()) for t in texts] for texts in zip(*[columns[i] for i in places])]
            for i, values in zip(places, zip(*rows) if rows else [()] * len(places)):
                columns[i] = pa.array(values, pa.string())
            yield pa.RecordBatch.from_arrays(columns, names=names)

    schema = T.StructType([T.StructField(f.name, T.StringType()) if i in places else f
                           for i, f in enumerate(docs.schema.fields)])
    return docs.mapInArrow(run, schema)


def likeness(left: str, right: str) -> Column:
    """Share of equal slots of two fingerprint columns, from 0 to 1."""
    slots = F.sequence(F.lit(0), F.lit(SLOTS - 1))
    same = F.filter(slots, lambda i: F.substring(F.col(left), i * DIGITS + 1, F.lit(DIGITS))
                    == F.substring(F.col(right), i * DIGITS + 1, F.lit(DIGITS)))
    return F.size(same) / F.lit(SLOTS)
