"""Byte-level BPE encoding and decoding.

The rank file of a byte-level vocabulary is turned into a sentencepiece BPE model: each byte is
written as one printable character and a piece scores its negative rank, so merges happen in
rank order. Texts are cut by the vocabulary's split pattern and each piece of text is encoded on
its own; decoding maps ids straight back to bytes.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from sentencepiece import sentencepiece_model_pb2 as model_pb2

#: Split pattern of the 50k byte-level vocabularies.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A space before more white space, where a text can't be cut at every single space.
SPACE_RUN = re.compile(r" \s")
#: Encoded chunks that a task remembers; the memory is emptied when it is full.
REMEMBERED = 600_000
#: Bytes of text (or token ids) that are worked on at a time.
SLICE = 1_000_000


def read_ranks(path: str) -> list[bytes]:
    """Tokens in rank order from a file of ``base64 rank`` lines."""
    ranks: dict[int, bytes] = {}
    with open(path, "rb") as lines:
        for line in lines:
            if line.strip():
                token, rank = line.split()
                ranks[int(rank)] = base64.b64decode(token)
    if sorted(ranks) != list(range(len(ranks))):
        raise ValueError(f"{path}: ranks must run from 0 without gaps")
    return [ranks[i] for i in range(len(ranks))]


def byte_characters() -> dict[int, str]:
    """One printable character per byte value; characters above U+00FF stand for the rest."""
    plain = [b for b in range(256) if chr(b).isprintable() and not chr(b).isspace()]
    rest = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(rest)}


def serialized_model(tokens: list[bytes]) -> bytes:
    """The vocabulary as a sentencepiece BPE model without any normalisation; piece ids equal
    ranks and the unknown piece, which no text can reach, comes last."""
    chars = byte_characters()
    model = model_pb2.ModelProto()
    for rank, token in enumerate(tokens):
        model.pieces.add(piece="".join(chars[b] for b in token), score=-float(rank))
    model.pieces.add(piece="<unk>", score=0.0, type=model_pb2.ModelProto.SentencePiece.UNKNOWN)
    spec = model.trainer_spec
    spec.model_type = model_pb2.TrainerSpec.BPE
    spec.vocab_size, spec.unk_id = len(model.pieces), len(tokens)
    spec.bos_id = spec.eos_id = spec.pad_id = -1
    norm = model.normalizer_spec
    norm.name = "identity"
    norm.add_dummy_prefix = norm.remove_extra_whitespaces = norm.escape_whitespaces = False
    return model.SerializeToString()


class Encoder:
    """Encodes texts chunk by chunk and remembers frequent chunks.

    A chunk is a word with the space before it. The split pattern never joins text across such
    a space, so the matches inside the chunks are the matches of the whole text.
    """

    def __init__(self, model: bytes, pattern: str = SPLIT_PATTERN):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.split = regex.compile(pattern).findall
        chars = byte_characters()
        self.as_chars = "".join(chars[b] for b in range(256))
        self.known: dict[str, bytes] = {}

    def chunks(self, text: str) -> list[str]:
        if SPACE_RUN.search(text):
            return self.split(text)
        first, *rest = text.split(" ")
        return [first, *[" " + word for word in rest]]

    def learn(self, chunks: list[str]) -> None:
        matches = [[c] if c.removeprefix(" ").isalpha() else self.split(c) for c in chunks]
        ids = self.processor.encode(self.spell([m for ms in matches for m in ms]), out_type=int, num_threads=1)
        packed = np.fromiter(chain.from_iterable(ids), np.int32).tobytes()
        ends = 4 * np.cumsum([0, *map(len, ids)])[np.cumsum([0, *map(len, matches)])]
        self.known.update(zip(chunks, (packed[i:j] for i, j in pairwise(ends.tolist()))))

    def spell(self, pieces: list[str]) -> list[str]:
        """Writes every byte as its character, for all pieces at once: byte 255, which UTF-8 never
        uses, separates them."""
        if not pieces:
            return []
        joined = "\udcff".join(pieces).encode("utf-8", "surrogateescape")
        return joined.decode("latin-1").translate(self.as_chars).split(self.as_chars[255])

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's token ids as consecutive 32-bit integers."""
        chunked = [self.chunks(t) for t in texts]
        words = set(chain.from_iterable(chunked))
        new = words.difference(self.known)
        if len(self.known) + len(new) > REMEMBERED:
            self.known.clear()
            new = words
        if new:
            self.learn(list(new))
        return [b"".join(map(self.known.__getitem__, chunks)) for chunks in chunked]


@lru_cache(maxsize=1)
def worker_encoder(model: bytes, pattern: str) -> Encoder:
    """The encoder of this worker process, kept with what it remembers from task to task."""
    return Encoder(model, pattern)


def slices(batch: pa.RecordBatch, sizes: list[int]) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of ``batch``, each ended once its sizes add up to ``SLICE``."""
    start = total = 0
    for i, size in enumerate(sizes, 1):
        total += size
        if total >= SLICE or i == len(sizes):
            yield batch.slice(start, i - start)
            start, total = i, 0


def encode(docs: DataFrame, tokens: list[bytes], id_col: str = "doc_id", text_col: str = "text",
           pattern: str = SPLIT_PATTERN) -> DataFrame:
    """One row per input row: its id and ``token_ids``, without special tokens.

    NULL and empty texts give an empty list; repeated rows are encoded separately and other
    input columns are not read.
    """
    model = docs.sparkSession.sparkContext.broadcast(serialized_model(tokens))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(model.value, pattern)
        for whole in batches:
            for batch in slices(whole, pc.binary_length(whole.column(1)).fill_null(0).to_pylist()):
                ids = encoder.encode([text or "" for text in batch.column(1).to_pylist()])
                ends = np.cumsum([0, *map(len, ids)]) // 4
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                                 pa.array(np.frombuffer(b"".join(ids), np.int32)))
                yield pa.RecordBatch.from_arrays([batch.column(0), lists], names=[id_col, "token_ids"])

    schema = T.StructType([docs.schema[id_col], T.StructField("token_ids", T.ArrayType(T.IntegerType()))])
    return docs.select(id_col, text_col).mapInArrow(run, schema)


def decode(encoded: DataFrame, tokens: list[bytes]) -> DataFrame:
    """Adds ``decoded``, the bytes that ``token_ids`` stand for (empty for NULL)."""
    vocabulary = encoded.sparkSession.sparkContext.broadcast(tokens)
    kept = [c for c in encoded.columns if c != "decoded"]
    at = kept.index("token_ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = vocabulary.value.__getitem__
        for whole in batches:
            for batch in slices(whole, pc.list_value_length(whole.column(at)).fill_null(0).to_pylist()):
                decoded = [b"".join(map(token, ids.values.to_numpy().tolist())) if ids.is_valid else b""
                           for ids in batch.column(at)]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(decoded, pa.binary())],
                                                 names=[*kept, "decoded"])

    schema = T.StructType([*[encoded.schema[c] for c in kept], T.StructField("decoded", T.BinaryType())])
    return encoded.select(*kept).mapInArrow(run, schema)
