"""Words of whole texts as 64-bit hashes, computed for many texts at once.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return; A-Z count as a-z.
"""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from starbuild.llm.chunks import text_bytes

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

BASE = 0x9E3779B97F4A7C15
POWERS = 64
FACTORS_STEP = 1 << 16


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit integers over all bits (the SplitMix64 finaliser)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


#: A random number for each byte; white space has none, and a capital that of its small letter.
BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
BYTE_CODES[ord("A") : ord("Z") + 1] = BYTE_CODES[ord("a") : ord("z") + 1]
BYTE_CODES[SPACE] = 0


@lru_cache(maxsize=2)
def _factors(steps: int) -> np.ndarray:
    """A factor for each place in a word: at first powers of the base, then unrelated random numbers.

    With powers alone, long words that repeat a few letters in certain patterns would
    have the same hash.
    """
    factors = mix(np.arange(1, steps * FACTORS_STEP + 1, dtype=np.uint64) * np.uint64(BASE))
    factors[:POWERS] = np.cumprod(np.append(np.uint64(1), np.full(POWERS - 1, BASE, np.uint64)))
    return factors


class Words(NamedTuple):
    """``hashes`` of all words, ``offsets`` of each text's words, and the texts' bytes."""

    hashes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    data: np.ndarray
    text_offsets: np.ndarray


def span_hashes(data: np.ndarray, starts: np.ndarray, codes: np.ndarray = BYTE_CODES) -> np.ndarray:
    """A hash of the bytes from each start to the next; bytes whose code is 0 are left out at the ends."""
    if not len(starts):
        return np.empty(0, np.uint64)
    data = data[starts[0] :]
    starts = starts - starts[0]
    lengths = np.diff(np.append(starts, len(data)))
    place = np.arange(len(data))
    place -= np.repeat(starts, lengths)
    values = codes[data]
    values *= _factors(int(lengths.max()) // FACTORS_STEP + 1)[place]
    return mix(np.add.reduceat(values, starts))


def split_words(texts: pa.Array) -> Words:
    data, text_offsets = text_bytes(texts)
    solid = ~SPACE[data]
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    first = text_offsets[:-1][np.diff(text_offsets) > 0]
    begins[first] = solid[first]
    starts = np.flatnonzero(begins)
    return Words(span_hashes(data, starts), np.searchsorted(starts, text_offsets), starts, data, text_offsets)


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of ``values`` between each two offsets."""
    total = np.append(0, np.cumsum(values, dtype=np.int64 if values.dtype.kind in "bui" else float))
    return total[offsets[1:]] - total[offsets[:-1]]


def owners(offsets: np.ndarray) -> np.ndarray:
    """The number of the text that each item belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def distinct(hashes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct hashes of each text, and their offsets."""
    parts = [np.unique(hashes[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]
    return np.concatenate([*parts, np.empty(0, hashes.dtype)]), np.append(0, np.cumsum([len(p) for p in parts], dtype=np.int64))


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the runs of ``size`` words in each text, and their offsets.

    A text with fewer words has one shingle, its whole sequence; one without
    words has none.
    """
    hashes, counts = words.hashes, np.diff(words.offsets)
    factors = mix(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
    full = np.zeros(len(hashes), np.uint64)
    for k, factor in enumerate(factors):
        full[: len(hashes) - k] += hashes[k:] * factor
    inside = np.arange(len(hashes)) + size <= np.repeat(words.offsets[1:], counts)
    for length in range(1, size):
        at = words.offsets[:-1][counts == length]
        full[at] = sum(hashes[at + k] * factors[k] for k in range(length)) + np.uint64(length)
        inside[at] = True
    return mix(full[inside]), np.append(0, np.cumsum(inside))[words.offsets]
