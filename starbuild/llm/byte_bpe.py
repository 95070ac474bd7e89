"""Byte-level BPE by longest matches and backtracking.

An Aho-Corasick automaton finds every vocabulary entry in a piece of text; bytes
stand in it as Latin-1 characters. The encoder takes the longest entry at each
place and steps back where two neighbours could not both result from merging.
Whether two entries may stand side by side is remembered. Each place of a piece
has at most one valid encoding before it, so a place that led nowhere is never
tried again, and the work grows in proportion to the piece.
"""

from __future__ import annotations

import base64
import itertools
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from starbuild.llm.chunks import distinct_chunks, gather, slices

#: Contractions, then letters, digits or other signs with one space before them, then white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

KEPT_CHUNKS = 300_000
KEPT_LENGTH = 64


class ByteBpe:
    """Encodes and decodes with the ranks of a vocabulary file (base64 token, rank)."""

    def __init__(self, rank_file: bytes, pattern: str = SPLIT_PATTERN):
        pairs = (line.split() for line in rank_file.splitlines() if line.strip())
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.tokens = [b""] * (max(self.ranks.values()) + 1)
        self.automaton = ahocorasick.Automaton()
        for token, rank in self.ranks.items():
            self.tokens[rank] = token
            self.automaton.add_word(token.decode("latin-1"), (rank, len(token)))
        self.automaton.make_automaton()
        self.split = regex.compile(pattern)
        self.fits = lru_cache(maxsize=1 << 20)(self._fits)
        self.chunks: dict[str, list[int]] = {}
        self.token_lengths = np.array([len(t) for t in self.tokens], np.int64)
        self.token_bytes = np.frombuffer(b"".join(self.tokens), np.uint8)

    def merge(self, piece: bytes) -> list[int]:
        """The encoding by its definition: merge the neighbours of lowest rank until none merge."""
        parts = [piece[i : i + 1] for i in range(len(piece))]
        while len(parts) > 1:
            ranked = [self.ranks.get(a + b, len(self.tokens)) for a, b in itertools.pairwise(parts)]
            if (best := min(ranked)) == len(self.tokens):
                break
            at = ranked.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return [self.ranks[part] for part in parts]

    def _fits(self, left: int, right: int) -> bool:
        return self.merge(self.tokens[left] + self.tokens[right]) == [left, right]

    def encode_piece(self, piece: bytes) -> list[int]:
        if (whole := self.ranks.get(piece)) is not None:
            return [whole]
        found: list[list[tuple[int, int]]] = [[] for _ in piece]
        for last, entry in self.automaton.iter(piece.decode("latin-1")):
            found[last + 1 - entry[1]].append(entry)
        out: list[int] = []
        choices: list[int] = []
        dead: set[int] = set()
        at, choice, fits = 0, len(found[0]) - 1, self.fits
        while at < len(piece):
            while choice >= 0:
                token, length = found[at][choice]
                if at + length not in dead and (not out or fits(out[-1], token)):
                    break
                choice -= 1
            if choice >= 0:
                out.append(token)
                choices.append(choice)
                at += length
                choice = len(found[at]) - 1 if at < len(piece) else 0
            else:
                dead.add(at)
                at -= len(self.tokens[out.pop()])
                choice = choices.pop() - 1
        return out

    def encode_chunk(self, chunk: str) -> list[int]:
        """The ids of a text, or of a part that starts where the split pattern always splits."""
        ids = self.chunks.get(chunk)
        if ids is None:
            ids = [i for piece in self.split.findall(chunk) for i in self.encode_piece(piece.encode("utf-8"))]
            if len(chunk) <= KEPT_LENGTH:
                if len(self.chunks) >= KEPT_CHUNKS:
                    self.chunks.clear()
                self.chunks[chunk] = ids
        return ids

    def encode(self, texts: pa.Array) -> pa.Array:
        """The ids of each text; a null counts as empty."""
        chunks = distinct_chunks(texts)
        coded = [self.encode_chunk(chunk) for chunk in chunks.distinct.to_pylist()]
        lengths = np.fromiter(map(len, coded), np.int64, len(coded))
        flat = np.fromiter(itertools.chain.from_iterable(coded), np.int32, int(lengths.sum()))
        ids, ends = gather(flat, lengths, chunks.index)
        return pa.ListArray.from_arrays(pa.array(ends[chunks.offsets], pa.int32()), pa.array(ids))

    def decode(self, ids: pa.Array) -> pa.Array:
        """The bytes that each list of ids stands for."""
        data, ends = gather(self.token_bytes, self.token_lengths, ids.flatten().to_numpy())
        lengths = ids.value_lengths().fill_null(0).to_numpy()
        offsets = ends[np.append(0, np.cumsum(lengths))]
        return pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(ids), [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        ).cast(pa.binary())


@lru_cache(maxsize=2)
def codec(rank_file: bytes, pattern: str) -> ByteBpe:
    """One codec for each vocabulary and Python worker."""
    return ByteBpe(rank_file, pattern)


def read_vocabulary(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def encode_documents(
    docs: DataFrame, vocabulary: str, pattern: str = SPLIT_PATTERN, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The token ids of every whole text, as columns ``id_col`` and ``ids``.

    ``vocabulary`` is the path of the rank file on the machine that plans the job;
    its content travels with the tasks. Null and empty texts give an empty list.
    Repeated rows are encoded each; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = codec(shared.value, pattern)
        for batch in batches:
            for part in slices(batch, "text"):
                yield pa.record_batch([part["id"], bpe.encode(part["text"])], names=["id", "ids"])

    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(encode, f"id {kind}, ids array<int>").withColumnRenamed("id", id_col)


def decode_documents(encoded: DataFrame, vocabulary: str, id_col: str = "doc_id") -> DataFrame:
    """``encoded`` with the bytes of its ids in a further column, ``decoded``."""
    shared = encoded.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = codec(shared.value, SPLIT_PATTERN)
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                yield pa.record_batch([part["id"], part["ids"], bpe.decode(part["ids"])], names=["id", "ids", "decoded"])

    rows = encoded.select(encoded[id_col].alias("id"), "ids")
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(decode, f"id {kind}, ids array<int>, decoded binary").withColumnRenamed("id", id_col)
