"""Toxicity of texts by a weighted finite-state grammar over clauses.

Small transducers read the words of a clause: insults, threats, targets, negation and reported
speech. Composed, they turn a clause into one pattern (a plain, aimed, negated or reported insult,
or a threat) with a weight, so a word counts by what its clause does with it. Insult stems and
pattern weights are learned from labelled texts; the other word lists are closed classes.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Labelled texts a model is fitted on, at most; they are chosen by a hash of their id.
SAMPLE_DOCS = 20_000
#: Lengths of the beginnings of words that may become insult stems; whole words may as well, and
#: end with this mark.
STEM_CHARS, WHOLE = range(3, 9), "$"
#: An insult's least share of toxic texts among those that hold it, least number of toxic texts,
#: and least share of all toxic texts.
STEM_PRECISION, STEM_TEXTS, STEM_SHARE = 0.95, 4, 0.01
#: A longer stem replaces a shorter one when it is found in this share of its toxic texts.
STEM_KEEPS = 0.98

#: Closed word classes in English, German, French and Spanish.
TARGETS = frozenset("you your yourself he him she her they them du dich dir ihr euch sie er tu toi te vous il elle "
                    "ils elles tú ti usted ustedes él ella ellos ellas".split())
NEGATIONS = frozenset("not no never isn't aren't don't nicht kein keine nie pas jamais aucun nunca jamás".split())
REPORTS = frozenset("said says wrote called calls quoted claimed sagte schrieb nannte dit écrit appelé dijo escribió "
                    "llamó".split())
THREATS = frozenset("kill hurt destroy shoot stab töten umbringen tuer frapper matar golpear".split())
CLAUSE_END = re.compile(r"[.,;:!?\n]")
WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
#: Words that a negation reaches.
NEGATION_REACH = 3

PATTERNS = ("insult", "aimed insult", "negated insult", "reported insult", "threat")
#: Weights before any label is seen, and the pull towards them.
PRIOR = np.array([2.0, 3.0, 0.5, 0.5, 2.0])
PRIOR_BIAS, PULL = -2.0, 0.01


@dataclass(frozen=True)
class Transducer:
    """Reads word classes; ``moves`` maps (state, class) to a state, other classes to ``rest``."""

    moves: dict[tuple[int, str], int]
    rest: dict[int, int]

    def step(self, state: int, kind: str) -> int:
        return self.moves.get((state, kind), self.rest.get(state, state))


def _seen(kind: str) -> Transducer:
    """State 1 once a word of this class was read."""
    return Transducer({(0, kind): 1}, {})


#: Counts down the words that the last negation still reaches, and stays at -1 after an insult
#: within that reach.
NEGATED = Transducer(
    {(s, "negation"): NEGATION_REACH for s in range(NEGATION_REACH + 1)}
    | {(s, "insult"): -1 for s in range(1, NEGATION_REACH + 1)},
    {s: s - 1 for s in range(1, NEGATION_REACH + 1)})
GRAMMAR = (_seen("insult"), _seen("threat"), _seen("target"), NEGATED, _seen("report"))


def clause_pattern(kinds: list[str]) -> str | None:
    """Runs the composed transducers over a clause's word classes."""
    states = (0,) * len(GRAMMAR)
    for kind in kinds:
        states = tuple(t.step(s, kind) for t, s in zip(GRAMMAR, states))
    insult, threat, target, negated, reported = states
    if insult:
        return ("negated insult" if negated < 0 else "reported insult" if reported else
                "aimed insult" if target else "insult")
    return "threat" if threat and target and not reported else None


class Reader:
    """Finds the clauses that hold an insult or a threat and sums their patterns."""

    def __init__(self, stems: dict[str, float]):
        self.stems = {s.removesuffix(WHOLE): weight for s, weight in stems.items()}
        insults = [re.escape(s.removesuffix(WHOLE)) + r"\b" * s.endswith(WHOLE)
                   for s in sorted(stems, key=len, reverse=True)]
        self.insult = re.compile("|".join(insults) or r"(?!)")
        words = [*insults, *(t + r"\b" for t in THREATS)]
        self.telling = re.compile(rf"\b(?:{'|'.join(words)})")

    def kind(self, word: str) -> str:
        if self.insult.match(word):
            return "insult"
        return ("threat" if word in THREATS else "target" if word in TARGETS else "negation" if word in NEGATIONS
                else "report" if word in REPORTS else "other")

    def features(self, text: str | None) -> list[float]:
        """Per pattern, the logarithm of one plus the weights of its clauses."""
        text = (text or "").lower()
        sums, end = dict.fromkeys(PATTERNS, 0.0), 0
        for hit in self.telling.finditer(text):
            if hit.start() < end:
                continue
            start = max(text.rfind(mark, end, hit.start()) for mark in ".,;:!?\n") + 1 or end
            stop = CLAUSE_END.search(text, hit.start())
            end = stop.start() if stop else len(text)
            words = WORD.findall(text, start, end)
            pattern = clause_pattern([self.kind(w) for w in words])
            if pattern:
                sums[pattern] += max([self.stems[m[0]] for w in words if (m := self.insult.match(w))], default=1.0)
        return [float(np.log1p(s)) for s in sums.values()]


@dataclass(frozen=True)
class ToxicityModel:
    """Insult stems with their weights, and the weight of each pattern."""

    stems: dict[str, float]
    weights: tuple[float, ...]
    bias: float


def _insult_stems(sample: DataFrame) -> dict[str, float]:
    """Beginnings of words that toxic texts hold and others hardly ever do, shortest first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = {0: Counter(), 1: Counter()}
        for batch in batches:
            for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = set(WORD.findall((text or "").lower()))
                counts[toxic].update({w[:n] for w in words for n in STEM_CHARS if len(w) >= n} | {w + WHOLE for w in words})
        stems = list(counts[1].keys() | counts[0].keys())
        yield pa.RecordBatch.from_arrays(
            [pa.array(stems, pa.string()), *[pa.array([counts[k][s] for s in stems], pa.int64()) for k in (1, 0)]],
            names=["stem", "toxic", "clean"])

    telling = sample.select("text", "toxic").mapInArrow(count, "stem string, toxic long, clean long").groupBy(
        "stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).filter(
        (F.col("toxic") >= STEM_TEXTS) & (F.col("toxic") >= STEM_PRECISION * (F.col("toxic") + F.col("clean"))))
    least = STEM_SHARE * sample.filter("toxic = 1").count()
    found = {r.stem: r for r in telling.filter(F.col("toxic") >= least).collect()}
    chosen: dict[str, float] = {}
    for stem in sorted(found, key=lambda s: (len(s), s)):
        if not any(stem.startswith(c) for c in chosen):
            # The longest form that loses no texts meets the fewest other words.
            row = found[max((s for s in found if s.startswith(stem) and found[s].toxic >= STEM_KEEPS * found[stem].toxic),
                            key=lambda s: (len(s), s))]
            chosen[row.stem] = float(np.log1p(row.toxic / (row.clean + 1)))
    return chosen


def fit(docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS, id_col: str = "doc_id",
        text_col: str = "text") -> ToxicityModel:
    """Learns stems and weights from the labelled rows (``id_col``, ``toxic`` 0 or 1; others are
    skipped), of which at most about ``sample_docs`` are read. Without toxic examples the model
    knows threats only."""
    known = labels.filter(F.col("toxic").isin(0, 1)).select(id_col, F.col("toxic").cast("int").alias("_toxic"))
    share = min(1.0, sample_docs / max(1, known.count()))
    # The sample's size is bounded, so it may be sent to every task.
    sample = F.broadcast(known.filter(F.pmod(F.xxhash64(id_col), F.lit(1_000_000)) < F.lit(int(share * 1_000_000))))
    texts = docs.join(sample, id_col).select(F.col(text_col).alias("text"), F.col("_toxic").alias("toxic"))
    stems = _insult_stems(texts)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader(stems)
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [pa.array([reader.features(t.as_py()) for t in batch.column(0)], pa.list_(pa.float64())),
                 batch.column(1)], names=["features", "toxic"])

    rows = texts.mapInArrow(describe, "features array<double>, toxic int").groupBy("features", "toxic").count().collect()
    weights = np.append(PRIOR, PRIOR_BIAS)
    if rows:
        x = np.column_stack([np.array([r.features for r in rows]), np.ones(len(rows))])
        y, n = np.array([r.toxic for r in rows]), np.array([r["count"] for r in rows])
        for _ in range(25):  # Newton steps of a logistic regression
            p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
            slope = x.T @ (n * (p - y)) + PULL * len(y) * (weights - np.append(PRIOR, PRIOR_BIAS))
            curve = (x * (n * np.maximum(p * (1 - p), 1e-6))[:, None]).T @ x + PULL * len(y) * np.eye(len(weights))
            weights = weights - np.linalg.solve(curve, slope)
    return ToxicityModel(stems, tuple(map(float, weights[:-1])), float(weights[-1]))


def score(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``score``, from 0 to 1 and higher for toxic texts, and ``predicted``, 1 from a
    score of 0.5.

    NULL and empty texts score like any text without a telling clause. Rows, repeated ones
    included, are kept, and input columns named ``score`` or ``predicted`` are replaced.
    """
    kept = [c for c in docs.columns if c not in ("score", "predicted")]
    at = kept.index(text_col)
    weights = np.array(model.weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader(model.stems)
        for batch in batches:
            sums = np.array([reader.features(t.as_py()) for t in batch.column(at)]).reshape(-1, len(PATTERNS))
            chance = 1 / (1 + np.exp(-np.clip(sums @ weights + model.bias, -30, 30)))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(chance), pa.array((chance >= 0.5).astype(np.int32))],
                names=[*kept, "score", "predicted"])

    schema = T.StructType([*[docs.schema[c] for c in kept], T.StructField("score", T.DoubleType()),
                           T.StructField("predicted", T.IntegerType())])
    return docs.select(*kept).mapInArrow(run, schema)
