"""Whole texts as references to distinct chunks.

Tokenisers split a text at white space before they do anything else, so a chunk
that occurs a thousand times in a batch needs to be encoded once. A chunk starts
at a space that a solid character follows, or at a sign that follows a letter; no
token of the split patterns in use crosses such a place.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 4 << 20

#: Bytes that can't begin a white-space character in UTF-8.
SOLID = np.ones(256, bool)
SOLID[[*range(0x09, 0x0E), *range(0x1C, 0x21), 0xC2, 0xE1, 0xE2, 0xE3]] = False

LETTER = np.zeros(256, bool)
LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = True
SIGN = ~LETTER
SIGN[[*range(0x00, 0x21), *range(ord("0"), ord("9") + 1), *range(0x7F, 0x100)]] = False

#: Capitals as small letters, and white space as spaces.
PLAIN = np.arange(256, dtype=np.uint8)
PLAIN[ord("A") : ord("Z") + 1] += 32
PLAIN[0x09:0x0E] = 0x20


class Chunks(NamedTuple):
    distinct: pa.Array
    index: np.ndarray
    offsets: np.ndarray


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, and where each text starts and the last one ends."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batch: pa.RecordBatch, column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive rows with at most ``most`` bytes of text, or one longer row."""
    _, offsets = text_bytes(batch[column])
    start = 0
    while start < len(batch):
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + most, "right")) - 1)
        yield batch.slice(start, end - start)
        start = end


def distinct_chunks(texts: pa.Array, plain: bool = False) -> Chunks:
    """The distinct chunks, and of each text the numbers of its chunks in order.

    ``plain`` is for tokenisers that ignore case and the kind of white space.
    """
    data, offsets = text_bytes(texts)
    data = PLAIN[data] if plain else data
    cut = np.zeros(len(data), bool)
    cut[:-1] = (data[:-1] == 0x20) & SOLID[data[1:]]
    cut[1:] |= LETTER[data[:-1]] & SIGN[data[1:]]
    cut[offsets[:-1][np.diff(offsets) > 0]] = True
    starts = np.flatnonzero(cut)
    ends = np.append(starts, len(data)).astype(np.int32)
    chunks = pa.StringArray.from_buffers(len(starts), pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(data)))
    coded = chunks.dictionary_encode()
    return Chunks(coded.dictionary, coded.indices.to_numpy(), np.searchsorted(starts, offsets))


def gather(values: np.ndarray, lengths: np.ndarray, index: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs of ``values`` in the order of ``index``, and where each run starts and the last one ends.

    ``values`` holds one run after another, of the given lengths.
    """
    first = np.cumsum(lengths) - lengths
    own = lengths[index]
    ends = np.append(0, np.cumsum(own))
    return values[np.repeat(first[index] - ends[:-1], own) + np.arange(ends[-1])], ends
