"""Sets of word shingles of whole texts, as sorted 64-bit hashes."""

from __future__ import annotations

import numpy as np

#: Lower-cases A-Z and leaves every other byte of UTF-8 text alone.
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
_ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit changes about half of the output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(text: str | None) -> np.ndarray:
    """A hash per word of the text; words are runs without ASCII white space, A-Z lower-cased."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass").translate(_LOWER), np.uint8)
    inside = ~_SPACE[data]
    if not inside.any():
        return np.empty(0, np.uint64)
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    # A word's hash is a polynomial in its bytes: position i weighs the i-th power of an odd number.
    place = np.arange(len(data)) - np.repeat(np.append(0, starts), np.diff(starts, prepend=0, append=len(data)))
    powers = np.full(int((ends - starts).max()) + 1, _ODD).cumprod()
    place = np.minimum(place, len(powers) - 1)
    weighted = (data.astype(np.uint64) + np.uint64(1)) * powers[place] * inside
    return mix(np.add.reduceat(weighted, starts) + (ends - starts).astype(np.uint64))


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Distinct shingles of ``words`` consecutive words, sorted. A shorter text is one shingle of
    all its words; a text without words has none."""
    hashes = word_hashes(text)
    if not len(hashes):
        return hashes
    count = max(1, len(hashes) - words + 1)
    joined = np.full(count, np.uint64(min(words, len(hashes))))
    for i in range(min(words, len(hashes))):
        joined = mix(joined * _ODD + hashes[i:i + count])
    return np.unique(joined)
