"""Groups of spelling variants: words that one edit turns into a much more frequent word.

Two words are near when one inserted, deleted or replaced letter tells them apart. Then either the
first or the last half of a word is found unchanged in the other. So the search matches one half
exactly and goes on through the other half with one error to spend, once from the end of the words
and once, on their mirror images, from the beginning.

It runs on an index of suffix ranks over the vocabulary with a delimiter around every word: all
places where a piece of text occurs are one interval of ranks, and a further letter in front narrows
it in constant time. Words meet only in buckets that share a half, so no bucket needs the whole
vocabulary; a bucket's index is built in blocks of bounded size.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casework.sources import storage

LETTERS = "a-zÀ-ÿ"
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
#: Words of a bucket, about; words of one index, and patterns searched in it at a time, at most.
BUCKET_WORDS, BLOCK_WORDS, PATTERNS = 2_000, 8_192, 4_096

#: Patterns with their intervals of suffix ranks: number of the pattern, first rank, rank after the last.
Found = tuple[np.ndarray, np.ndarray, np.ndarray]


class SuffixIndex:
    """Suffix ranks of distinct ``words`` in ascending order, each between two delimiters."""

    def __init__(self, words: list[str]):
        text = np.frombuffer(f"\0{'\0'.join(words)}\0".encode("utf-32-le"), np.uint32)
        self.letters, codes = np.unique(text, return_inverse=True)
        n, ranks, depth = len(text), codes, 1
        while depth <= max(map(len, words), default=0) + 1:  # ranks by twice as many letters each time
            after = np.append(ranks[depth:] + 1, np.zeros(min(depth, n), ranks.dtype))
            ranks, depth = np.unique(ranks * (n + 1) + after, return_inverse=True)[1], 2 * depth
        # Suffixes that are equal up to the next delimiter come in the order of the words behind it.
        before = codes[np.argsort(ranks, kind="stable") - 1]
        #: Where the suffixes begin that put a letter (column) before those from a rank (row) on. The
        #: last column is for letters that no word has.
        self.steps = np.zeros((n + 1, len(self.letters) + 1), np.int32)
        self.steps[np.arange(1, n + 1), before] = 1
        self.steps = self.steps.cumsum(axis=0, dtype=np.int32)
        self.steps[:, 1:] += self.steps[-1, :-1].cumsum(dtype=np.int32)

    def extend(self, found: Found, letters: np.ndarray) -> Found:
        """Puts a letter in front of every pattern and keeps those that still occur."""
        pattern, low, high = found
        low, high = self.steps[low, letters[pattern]], self.steps[high, letters[pattern]]
        return tuple(a[low < high] for a in (pattern, low, high))

    def near(self, patterns: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a pattern and a word, by their numbers, where the word ends in the pattern's last half and one
        edit apart from that equals it. All patterns have the same length."""
        size = len(patterns[0])
        codes = np.frombuffer("".join(patterns).encode("utf-32-le"), np.uint32).reshape(-1, size)
        place = np.searchsorted(self.letters, codes)
        known = self.letters[np.minimum(place, len(self.letters) - 1)] == codes
        letters = np.where(known, place, len(self.letters)).T
        delimiter = np.zeros(len(patterns), np.int64)

        everything = np.arange(len(patterns)), np.zeros(len(patterns), np.int64), np.full(len(patterns), len(self.steps) - 1)
        exact = self.extend(everything, delimiter)
        for at in range(size - 1, size - size // 2 - 1, -1):
            exact = self.extend(exact, letters[at])
        edited = exact[0][:0], exact[1][:0], exact[2][:0]
        for left in range(size - size // 2, -1, -1):  # letters of the pattern that are still to be read
            expected = letters[left - 1] if left else delimiter
            pattern, low, high = exact
            lows, highs = self.steps[low], self.steps[high]
            row, letter = np.nonzero(lows < highs)
            other = (letter > 0) & (letter != expected[pattern[row]])
            row, letter = row[other], letter[other]
            strange = pattern[row], lows[row, letter], highs[row, letter]
            # A strange letter is inserted before the expected one or stands in its place.
            edited = self.extend(_joined(edited, strange), expected)
            if left:
                edited = _joined(edited, strange, exact)  # and the expected letter may be missing
                exact = self.extend(exact, expected)
        # What begins and ends with a delimiter is a whole word, and such suffixes rank like the words.
        pairs = np.unique(np.stack([edited[0], edited[1] - 1]), axis=1)
        return pairs[0], pairs[1]


def _joined(*found: Found) -> Found:
    return tuple(np.concatenate(arrays) for arrays in zip(*found))


def near_in_bucket(words: list[str], asked: list[str], from_start: bool) -> Iterator[tuple[str, str]]:
    """Pairs of a word of ``asked`` and a near one of ``words`` that share the first or the last half of the former."""
    turn = -1 if from_start else 1
    words = sorted({w[::turn] for w in words})
    by_length: dict[int, list[str]] = {}
    for word in sorted({w[::turn] for w in asked}):
        by_length.setdefault(len(word), []).append(word)
    for start in range(0, len(words), BLOCK_WORDS):
        block = words[start:start + BLOCK_WORDS]
        index = SuffixIndex(block)
        for same in by_length.values():
            for first in range(0, len(same), PATTERNS):
                patterns = same[first:first + PATTERNS]
                for i, j in zip(*index.near(patterns)):
                    yield patterns[i][::turn], block[j][::turn]


def vocabulary(docs: DataFrame, min_chars: int = 7, min_count: int = 2, text_col: str = "text") -> DataFrame:
    """Words of all texts with their number of occurrences ``n``: runs of letters from a to z and from
    À to ÿ, A to Z lower-cased, of at least ``min_chars`` letters and ``min_count`` occurrences. NULL and empty
    texts have none."""
    run = re.compile(f"[{LETTERS}]{{{min_chars},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = Counter()
            for text in batch.column(0):
                found.update(run.findall((text.as_py() or b"").translate(_LOWER).decode()))
            yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())],
                                             names=["word", "n"])

    return docs.select(F.col(text_col).cast("binary")).mapInArrow(count, "word string, n long").groupBy("word").agg(
        F.sum("n").alias("n")).filter(F.col("n") >= min_count)


def near_words(words: DataFrame) -> DataFrame:
    """Pairs ``word``, ``near`` of different words of ``words`` that are one edit apart, in both orders,
    with the number of occurrences ``near_n`` of the second."""
    buckets = max(1, 2 * words.count() // BUCKET_WORDS)
    size = F.length("word")

    def halves(from_start: bool) -> Column:
        """The halves under which a word is searched, its own among them: a near word may be a letter
        shorter or longer."""
        def half(length: Column) -> Column:
            n = F.floor(length / 2).cast("int")
            text = F.substring("word", F.lit(1), n) if from_start else F.substring("word", -n, n)
            return F.struct(F.lit(from_start).alias("from_start"), F.pmod(F.xxhash64(text), F.lit(buckets)).alias("bucket"),
                            (n == F.floor(size / 2)).alias("asked"))
        return F.array_distinct(F.array(half(size - 1), half(size), half(size + 1)))

    met = words.select("word", "n", F.inline(F.concat(halves(True), halves(False))))

    def search(group: pa.Table) -> pa.Table:
        names, counts = group["word"].to_pylist(), group["n"].to_pylist()
        count, from_start = dict(zip(names, counts)), group["from_start"][0].as_py()
        asked = [w for w, a in zip(names, group["asked"].to_pylist()) if a]
        pairs = [(word, near, count[near]) for word, near in near_in_bucket(names, asked, from_start)
                 # Words with the same first half are found from the start.
                 if from_start or not near.startswith(word[:len(word) // 2])]
        return pa.table({name: pa.array([p[i] for p in pairs], kind) for i, (name, kind) in enumerate(
            (("word", pa.string()), ("near", pa.string()), ("near_n", pa.int64())))})

    return met.groupBy("from_start", "bucket").applyInArrow(search, "word string, near string, near_n long")


def group_variants(words: DataFrame, times: int = 10) -> DataFrame:
    """``words`` (distinct ``word``, occurrences ``n``) with their spelling variants.

    ``form`` is the near word with the most occurrences (ties: the smallest), if it has at least
    ``times`` as many as the word, and ``form_n`` its occurrences; NULL otherwise. ``root`` is the last
    word that forms lead to, the word itself without a form, and ``n_near`` the number of near words.
    """
    folder = storage.new_run_dir(words.sparkSession, "spelling")
    words = storage.write_snapshot(words.select("word", "n"), f"{folder}/words")
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    formed = storage.write_snapshot(
        words.join(best, "word", "left").withColumn("often", -F.col("best.less") >= times * F.col("n")).select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(F.col("often"), F.col("best.near")).alias("form"),
            F.when(F.col("often"), -F.col("best.less")).alias("form_n")), f"{folder}/forms")
    # Every step doubles how far a root lies from its word; forms grow tenfold, so there are few.
    roots, step, moved = formed.filter("form IS NOT NULL").select("word", F.col("form").alias("root")), 0, True
    while moved:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = storage.write_snapshot(roots.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), f"{folder}/roots-{step}")
        step, moved = step + 1, not roots.filter("moved").isEmpty()
    return formed.join(roots.select("word", "root"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
