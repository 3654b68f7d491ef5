"""Hashes of word n-grams."""

from __future__ import annotations

from collections.abc import Iterable
from zlib import crc32

import numpy as np


def ngram_hashes(words: list[bytes], longest: int) -> np.ndarray:
    """CRC-32 of every run of 1 to ``longest`` consecutive words, joined by one space, repeats
    included: first all single words, then all pairs, and so on."""
    ends = list(map(crc32, words))
    found: list[Iterable[int]] = [ends]
    following = [b" " + w for w in words]
    for n in range(1, min(longest, len(words))):
        ends = list(map(crc32, following[n:], ends))  # goes on from the checksum of the shorter run
        found.append(ends)
    return np.concatenate([np.array(e, np.uint32) for e in found])
