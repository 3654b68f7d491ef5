"""Similarity join of texts on word shingles, with PartEnum signatures.

Texts link when the Jaccard similarity of their shingle sets reaches a threshold. Sets of
similar size then differ in at most k shingles, so when the space of shingles is cut into more
than k parts, some part holds exactly the same shingles in both sets. Every set therefore emits
one signature per part (for small k: per subset of parts), and only sets that share a signature
are compared.

The join works on distinct shingle sets, so exact copies never meet as pairs. Signatures travel
as packed arrays. A signature shared by more than ``SMALL`` sets links them to one of them first;
afterwards only its members in different components are compared in full, so the pairs of a large
group of near copies are never listed. No link is lost for k up to 30; larger sets emit only some
of their signatures and may, very rarely, share none.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casework.llm.components import connected_components
from casework.llm.shingles import mix, shingle_set
from casework.sources import storage

#: Sets sharing a signature that are still compared with each other right away.
SMALL = 8
#: Ways to choose the set that represents a frequent signature.
ORDERS = 8
#: Signatures of a set in one band, when its parts are many. Differences fall into parts at random and spare
#: more than a third of them, so the chance that all of these differ is below one in 10^12.
ENOUGH = 64
#: 64-bit words of a parity sketch.
SKETCH_WORDS = 16
#: Documents for each of the buckets that signatures are dealt into.
BUCKET_DOCS = 4000


@cache
def band_of(size: int, percent: int) -> tuple[int, int, int]:
    """The size band of a set: its number, its largest size and that of the next band. Linked
    sets lie in the same or in neighbouring bands."""
    number, top = 0, 1
    while top < size:
        number, top = number + 1, (top + 1) * 100 // percent
    return number, top, (top + 1) * 100 // percent


@cache
def subsets(parts: int, size: int) -> np.ndarray:
    return np.array(list(combinations(range(parts), size)))


def signatures(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Signatures of one set: those of its own band and of the next, so that it meets both
    smaller and larger sets. Two linked sets differ in at most k shingles."""
    band, *tops = band_of(len(shingles), percent)
    found = []
    for number, top in zip((band, band + 1), tops):
        k = 2 * (100 - percent) * top // (100 + percent)
        if k == 0:
            continue  # linked sets of this size are equal
        # Few parts may leave one empty in many sets; subsets of parts keep signatures telling. Of
        # many parts about a third stay equal in linked sets, so ENOUGH of them always hold one. In
        # between, two parts stay equal: one with several shingles tells alone, others in pairs.
        width = 3 if k <= 5 else 2 if k <= 12 else 1
        parts = k + (2 if 12 < k <= 30 else width)
        part = (mix(shingles + np.uint64(number)) >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
        order = np.argsort(part)
        held, starts, counts = np.unique(part[order], return_index=True, return_counts=True)
        sums = np.zeros(parts, np.uint64)
        sums[held] = np.add.reduceat(mix(shingles * np.uint64(3))[order], starts)
        if width == 1:
            chosen = held[counts >= (2 if k <= 30 else 3)][:ENOUGH]
            content = sums[chosen]
            few = np.setdiff1d(np.arange(parts, dtype=np.uint64), chosen) if k <= 30 else chosen[:0]
            if len(few) > 1:
                one, two = few[subsets(len(few), 2)].T
                chosen = np.concatenate([chosen, (one + np.uint64(1)) * np.uint64(parts) + two])
                content = np.concatenate([content, mix(mix(sums[one]) + sums[two])])
        else:
            groups = subsets(parts, width)
            chosen, content = np.arange(len(groups), dtype=np.uint64), np.zeros(len(groups), np.uint64)
            for i in range(width):
                content = mix(content + sums[groups[:, i]])
        found.append(mix(content + mix(chosen + np.uint64(number << 32))))
    return np.concatenate(found) if found else np.empty(0, np.uint64)


def set_id(shingles: np.ndarray) -> int:
    """A 64-bit name of a shingle set: equal sets share it."""
    return int(mix(mix(shingles).sum(keepdims=True, dtype=np.uint64) + np.uint64(len(shingles))).view(np.int64)[0])


def parity_sketch(shingles: np.ndarray) -> np.ndarray:
    """Every shingle flips one of the sketch's bits. Two sketches therefore differ in at most as
    many bits as their sets differ in shingles."""
    bits = np.bincount((mix(shingles) >> np.uint64(54)).astype(np.int64), minlength=64 * SKETCH_WORDS) & 1
    return np.packbits(bits.astype(np.uint8)).view(np.int64)


def _may_link(a: str, b: str, percent: int) -> Column:
    """Whether the sizes and sketches of two sets allow a link."""
    one, two = F.col(f"{a}.n"), F.col(f"{b}.n")
    apart = sum((F.bit_count(F.col(f"{a}.sketch")[i].bitwiseXOR(F.col(f"{b}.sketch")[i])) for i in range(SKETCH_WORDS)),
                F.lit(0))
    return (100 * F.least(one, two) >= percent * F.greatest(one, two)) & (
        (100 + percent) * apart <= (100 - percent) * (one + two))


def _described(batch: pa.RecordBatch, words: int, percent: int) -> pa.RecordBatch:
    """Size, name, sketch and signatures of the shingle set of each text ``(id, text, key)``. Of
    equal sets in a batch only the first carries signatures."""
    sets = [shingle_set(t.as_py(), words) for t in batch.column(1)]
    nodes = [set_id(s) if len(s) else None for s in sets]
    first: dict[int | None, int] = {None: -1}
    for i, node in enumerate(nodes):
        first.setdefault(node, i)
    return pa.RecordBatch.from_arrays(
        [batch.column(0), batch.column(2), pa.array([len(s) for s in sets], pa.int64()), pa.array(nodes, pa.int64()),
         pa.array([parity_sketch(s) for s in sets], pa.list_(pa.int64())),
         pa.array([signatures(s, percent).view(np.int64) if first[node] == i else None
                   for i, (node, s) in enumerate(zip(nodes, sets))], pa.list_(pa.int64()))],
        names=["id", "key", "n", "node", "sketch", "signatures"])


def _places(sorted_keys: np.ndarray) -> np.ndarray:
    """Start index of the run of equal keys that each element belongs to."""
    new = np.concatenate(([True], sorted_keys[1:] != sorted_keys[:-1])) if len(sorted_keys) else np.empty(0, bool)
    return np.maximum.accumulate(np.where(new, np.arange(len(sorted_keys)), 0))


def _distinct(signature: np.ndarray, node: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct pairs of signature and set, by signature. The sets of a signature come in one of
    ``ORDERS`` orders."""
    way = mix(signature.view(np.uint64) % np.uint64(ORDERS))
    order = np.lexsort((mix(node.view(np.uint64) + way), signature))
    signature, node = signature[order], node[order]
    fresh = np.ones(len(node), bool)
    fresh[1:] = (signature[1:] != signature[:-1]) | (node[1:] != node[:-1])
    return signature[fresh], node[fresh]


def _thinned(signature: np.ndarray, node: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keeps ``SMALL`` + 1 distinct sets of a signature, enough to show that it is frequent. The others get
    a signature of their own together with the first, so they are still compared with it."""
    signature, node = _distinct(signature, node)
    start = _places(signature)
    hidden = np.arange(len(start)) - start > SMALL
    if not hidden.any():
        return signature, node
    pairs = np.unique(np.stack([node[start[hidden]], node[hidden]], axis=1), axis=0)
    own = mix(mix(pairs[:, 0].view(np.uint64)) + pairs[:, 1].view(np.uint64)).view(np.int64)
    return (np.concatenate([signature[~hidden], own, own]),
            np.concatenate([node[~hidden], pairs[:, 0], pairs[:, 1]]))


def _candidates(signature: np.ndarray, node: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of sets to compare, and the signatures that more than ``SMALL`` sets share. Each of
    these pairs its sets with one of them, chosen in one of ``ORDERS`` ways, so near copies find some
    close relative among a few."""
    signature, node = _distinct(signature, node)
    start = _places(signature)
    size = np.bincount(start, minlength=len(start))[start] if len(start) else start
    index = np.arange(len(start))
    large = size > SMALL
    pairs = [np.stack([node[start], node], axis=1)[large & (index > start)]]
    for step in range(1, SMALL):
        later = index[~large & (index - start >= step)]
        pairs.append(np.stack([node[later - step], node[later]], axis=1))
    return np.unique(np.sort(np.concatenate(pairs), axis=1), axis=0), np.unique(signature[large])


def link_texts(docs: DataFrame, words: int, percent: int, id_col: str = "doc_id",
               text_col: str = "text") -> DataFrame:
    """One row per input row: id, ``n_shingles`` and ``component_id``, the smallest id that links
    reach from it.

    Two texts link when 100 * |intersection| >= ``percent`` * |union| of their distinct shingles
    of ``words`` words. Texts without words (NULL and empty ones too) have no shingles and stay
    alone; rows with equal texts, repeated rows included, share a component. A row with a NULL id
    links like any other but names no component, unless all rows of its component lack one. Other
    input columns are not read.
    """
    spark = docs.sparkSession
    folder = storage.new_run_dir(spark, "ngram-join")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"),
                        F.xxhash64(text_col).alias("key"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _described(batch, words, percent)

    sets = storage.write_snapshot(
        texts.mapInArrow(describe, "id long, key long, n long, node long, sketch array<long>, signatures array<long>"),
        f"{folder}/sets")
    signed = sets.filter("signatures is not null").select("node", "signatures")
    # One row stands for each distinct set; ids may repeat with other texts.
    nodes = storage.write_snapshot(
        sets.filter("node is not null").groupBy("node").agg(F.min(F.struct(F.isnull("id").alias("unnamed"), "id", "key", "n", "sketch")).alias("of")).select(
            "node", "of.*"), f"{folder}/nodes")
    buckets = max(1, sets.count() // BUCKET_DOCS)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = pc.list_value_length(batch.column(1)).to_numpy()
            signature, node = _thinned(batch.column(1).flatten().to_numpy(), np.repeat(batch.column(0).to_numpy(), counts))
            bucket = (signature.view(np.uint64) >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
            order = np.argsort(bucket, kind="stable")
            held, starts = np.unique(bucket[order], return_index=True)
            parts = np.split(np.stack([signature, node], axis=1)[order], starts[1:]) if len(held) else []
            yield pa.RecordBatch.from_arrays(
                [pa.array(held.astype(np.int64)), pa.array([p.tobytes() for p in parts], pa.binary())],
                names=["bucket", "entries"])

    def meet(table: pa.Table) -> pa.Table:
        entries = np.frombuffer(b"".join(table["entries"].to_pylist()), np.int64).reshape(-1, 2)
        pairs, frequent = _candidates(entries[:, 0], entries[:, 1])
        return pa.table({"a": np.concatenate([pairs[:, 0], frequent]),
                         "b": pa.array(pairs[:, 1].tolist() + [None] * len(frequent), pa.int64())})

    met = storage.write_snapshot(
        signed.mapInArrow(deal, "bucket long, entries binary").groupBy("bucket").applyInArrow(meet, "a long, b long"),
        f"{folder}/met")
    links = _verified(texts, nodes, met.filter("b is not null").distinct(), words, percent, f"{folder}/first")
    frequent = met.filter("b is null").select(F.col("a").alias("signature")).distinct()
    labels = connected_components(links, f"{folder}/components")
    if not frequent.isEmpty():
        frequent = storage.write_snapshot(frequent, f"{folder}/frequent")
        members = signed.select("node", F.explode("signatures").alias("signature")).join(frequent, "signature").distinct()
        members = storage.write_snapshot(
            members.join(labels, "node", "left").select("signature", "node", F.coalesce("label", "node").alias("label")),
            f"{folder}/members")
        mixed = members.groupBy("signature").agg(F.min("label").alias("x"), F.max("label").alias("y")).filter("x < y")
        apart = members.join(mixed, "signature").select("signature", "node", "label").join(
            nodes.select("node", "n", "sketch"), "node")
        rest = apart.alias("p").join(
            apart.alias("q"), (F.col("p.signature") == F.col("q.signature")) & (F.col("p.label") < F.col("q.label"))
            & _may_link("p", "q", percent)).select(
            F.least("p.node", "q.node").alias("a"), F.greatest("p.node", "q.node").alias("b")).distinct()
        rest = storage.write_snapshot(rest, f"{folder}/rest")
        if not rest.isEmpty():
            links = links.union(_verified(texts, nodes, rest, words, percent, f"{folder}/second"))
            labels = connected_components(links, f"{folder}/all-components")
    return _components(sets, nodes, labels, id_col)


def _verified(texts: DataFrame, nodes: DataFrame, pairs: DataFrame, words: int, percent: int,
              folder: str) -> DataFrame:
    """The pairs ``(a, b)`` of sets that reach the threshold, by their exact shingles. Sizes and
    sketches rule most others out before any text is read."""
    sketches = nodes.select("node", "n", "sketch")
    pairs = storage.write_snapshot(
        pairs.join(sketches.alias("q"), F.col("b") == F.col("q.node")).join(
            sketches.alias("p"), F.col("a") == F.col("p.node")).filter(_may_link("p", "q", percent)).select("a", "b"),
        f"{folder}/pairs")
    wanted = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    firsts = nodes.join(wanted, "node").select("node", F.col("id").alias("first"), F.col("key").alias("text_key"))
    held = storage.write_snapshot(
        texts.join(firsts, F.col("id").eqNullSafe(F.col("first")) & (F.col("key") == F.col("text_key"))).select(
            "node", "text").dropDuplicates(["node"]),  # repeated rows would meet as pairs
        f"{folder}/texts")
    left = held.select(F.col("node").alias("a"), F.col("text").alias("text_a"))
    right = held.select(F.col("node").alias("b"), F.col("text").alias("text_b"))

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, one = None, None
        for batch in batches:
            linked = []
            for a, text_a, text_b in zip(*[batch.column(i).to_pylist() for i in (0, 2, 3)]):
                if a != last:
                    last, one = a, shingle_set(text_a, words)
                two = shingle_set(text_b, words)
                union = len(np.union1d(one, two))
                linked.append(100 * (len(one) + len(two) - union) >= percent * union)
            yield pa.RecordBatch.from_arrays(batch.columns[:2], names=["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return storage.write_snapshot(
        pairs.join(right, "b").join(left, "a").select("a", "b", "text_a", "text_b").mapInArrow(check, "a long, b long"),
        f"{folder}/links")


def _components(sets: DataFrame, nodes: DataFrame, labels: DataFrame, id_col: str) -> DataFrame:
    """Names every component after its smallest id."""
    grouped = nodes.select("node", F.col("id").alias("first")).join(labels, "node", "left").withColumn(
        "label", F.coalesce("label", "node"))
    smallest = grouped.groupBy("label").agg(F.min("first").alias("component_id"))
    named = grouped.join(smallest, "label").select("node", "component_id")
    return sets.join(named, "node", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))
