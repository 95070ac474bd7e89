"""BPE from a tokenizer file, by longest matches of compatible neighbours.

An Aho-Corasick automaton finds the longest vocabulary entry at each place of a
piece of text. A row of entries is the encoding that merging would give exactly if
each two neighbours are compatible, that is, if no merge ever joins them across
their border. So the encoder takes the longest entry, falls back to shorter ones
where a pair is not compatible, and steps back where none is left. A place that led
nowhere is not tried again, so the work grows in proportion to the text. All new
pieces of a slice of text move together, one entry a step.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from starbuild.llm.byte_bpe import SPLIT_PATTERN, read_vocabulary
from starbuild.llm.chunks import distinct_chunks, gather, slices
from starbuild.llm.words import BASE

NEVER = 1 << 30
#: Stands between two pieces; no vocabulary entry holds it, as bytes are Latin-1 characters.
BETWEEN = 0x100
#: Chunks that are one piece, so the split pattern need not look at them.
ONE_WORD = r"^ ?[A-Za-z\x{C0}-\x{D6}\x{D8}-\x{F6}\x{F8}-\x{24F}]+$"
KEPT_BYTES = 32 << 20
PAIR_BITS = 20
DECODED_ROWS = 500


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies: printable ones for themselves, others from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in plain]
    return {chr(byte): byte for byte in plain} | {chr(0x100 + n): byte for n, byte in enumerate(others)}


def pair_slots(keys: np.ndarray) -> np.ndarray:
    """The place of each pair in the table of pairs seen before; a later pair takes the place of an earlier one."""
    return (keys.astype(np.uint64) * np.uint64(BASE)) >> np.uint64(64 - PAIR_BITS)


class PairBpe:
    """Encodes and decodes as a byte-level BPE tokenizer file says.

    ``special`` tells whether the strings of its added tokens stand for their ids or are ordinary text.
    """

    def __init__(self, tokenizer: bytes, special: bool = True):
        setup = json.loads(tokenizer)
        model, added = setup["model"], setup.get("added_tokens", [])
        if model["type"] != "BPE" or setup["pre_tokenizer"]["type"] != "ByteLevel" or setup["normalizer"]:
            raise ValueError("the tokenizer file is not one of plain byte-level BPE")
        if any(token[rule] for token in added for rule in ("single_word", "lstrip", "rstrip")):
            raise ValueError("added tokens that take in their surroundings are not supported")
        letters = byte_letters()
        ids = {bytes(letters[c] for c in token): number for token, number in model["vocab"].items()}
        size = max([*ids.values(), *(token["id"] for token in added)]) + 1
        self.tokens = [b""] * size
        self.rank, self.left, self.right = [-1] * size, [-1] * size, [-1] * size
        self.merged: dict[tuple[int, int], int] = {}
        for token, number in ids.items():
            self.tokens[number] = token
        reached = {number for token, number in ids.items() if len(token) == 1}
        for rank, pair in enumerate(model["merges"]):
            a, b = pair if isinstance(pair, list) else pair.split(" ")
            a, b = (ids[bytes(letters[c] for c in part)] for part in (a, b))
            whole = ids[self.tokens[a] + self.tokens[b]]
            if self.rank[whole] >= 0 or any(len(self.tokens[part]) > 1 and self.rank[part] < 0 for part in (a, b)):
                raise ValueError(f"merge {rank} is not the only one for its entry, or comes before those of its parts")
            # an entry can only come out if nothing joins its two parts earlier in another way
            if a in reached and b in reached and self.compatible(a, b):
                reached.add(whole)
            self.merged[a, b], self.rank[whole], self.left[whole], self.right[whole] = rank, rank, a, b

        self.automaton = ahocorasick.Automaton()
        # entries of one or two bytes match nearly everywhere, so they come from a table of byte pairs
        self.short = np.full((256, BETWEEN + 1), -1, np.int64)
        shorter = [-1] * size
        for number in sorted(reached, key=lambda number: len(self.tokens[number])):
            token = self.tokens[number]
            shorter[number] = next((ids[token[:n]] for n in range(len(token) - 1, 0, -1) if ids.get(token[:n]) in reached), -1)
            if len(token) > 2:
                self.automaton.add_word(token.decode("latin-1"), number)
            elif len(token) == 2:
                self.short[token[0], token[1]] = number
            else:
                self.short[token[0]] = number
        self.automaton.make_automaton()
        self.shorter = np.array(shorter, np.int64)
        self.special = {token["content"]: token["id"] for token in added} if special else {}
        for token in added:
            self.tokens[token["id"]] = token["content"].encode("utf-8")
        self.lengths = np.array([len(token) for token in self.tokens], np.int64)
        self.bytes = np.frombuffer(b"".join(self.tokens), np.uint8)
        self.split = regex.compile(SPLIT_PATTERN)
        self.special_split = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")")
        self.pairs = np.full(1 << PAIR_BITS, -1, np.int64)
        self._forget()

    def _forget(self) -> None:
        self.known, self.ids, self.counts = pa.array([], pa.string()), np.empty(0, np.uint32), np.empty(0, np.int64)

    def compatible(self, a: int, b: int) -> bool:
        """Whether no merge joins two neighbours across their border.

        Goes back in time: the one made last is taken apart, until both borders are
        single bytes. Two parts would have merged if their pair comes before the
        merges that used them up; at the same rank the left pair goes first.
        """
        rank, merged = self.rank, self.merged
        end_a = end_b = NEVER
        while True:
            joined = merged.get((a, b), NEVER)
            if joined < end_a and joined <= end_b:
                return False
            if rank[a] > rank[b]:
                end_a, a = rank[a], self.right[a]
            elif rank[b] >= 0:
                end_b, b = rank[b], self.left[b]
            else:
                return True

    def fits(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """:meth:`compatible` for many pairs, through a table of those seen before."""
        keys = a << 32 | b
        slots = pair_slots(keys)
        entries = self.pairs[slots]
        missing = entries >> 1 != keys
        found = (entries & 1).astype(bool)
        if missing.any():
            new, place = np.unique(keys[missing], return_inverse=True)
            answers = np.array([self.compatible(key >> 32, key & 0xFFFFFFFF) for key in new.tolist()], bool)
            self.pairs[pair_slots(new)] = new << 1 | answers
            found[missing] = answers[place]
        return found

    def encode_pieces(self, data: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces one after another, and how many each has; ``data`` holds their bytes."""
        ends = np.cumsum(sizes + 1) - 1
        starts = ends - sizes
        spaced = np.full(len(data) + len(sizes), BETWEEN, "<u2")
        inside = np.ones(len(spaced), bool)
        inside[ends] = False
        spaced[inside] = data
        matches = chain.from_iterable(self.automaton.iter(spaced.tobytes().decode("utf-16-le")))
        last, token = np.fromiter(matches, np.int64).reshape(-1, 2).T
        longest = np.full(len(spaced), -1, np.int64)
        longest[inside] = self.short[data, spaced[1:][inside[:-1]]]
        # matches come in the order of their ends, so the longest at a place is set last
        longest[last + 1 - self.lengths[token]] = token

        # the entry that ends before each place, and the places that nothing can follow
        before = np.full(len(spaced), -1, np.int64)
        dead = np.zeros(len(spaced), bool)
        at, end = (places[sizes > 0] for places in (starts, ends))
        token = longest[at]
        while len(at):
            after = at + self.lengths[token]
            left = before[at]
            taken = (token >= 0) & ~dead[np.minimum(after, end)]
            inner = np.flatnonzero(taken & (left >= 0))
            taken[inner] = self.fits(left[inner], token[inner])
            stuck = ~taken & (token < 0)
            back = at[stuck]
            dead[back], before[back] = True, -1
            at = np.where(taken, after, at)
            at[stuck] -= self.lengths[left[stuck]]
            before[at[taken]] = token[taken]
            token = np.where(taken, longest[at], self.shorter[np.where(stuck, left, token)])
            more = at < end
            at, end, token = at[more], end[more], token[more]
        found = before >= 0
        total = np.append(0, np.cumsum(found))
        return before[found].astype(np.uint32), total[ends + 1] - total[starts]

    def encode_chunks(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all chunks one after another, and how many each has."""
        single = pc.match_substring_regex(chunks, ONE_WORD).to_numpy(zero_copy_only=False)
        split = [self.split.findall(chunk) for chunk in chunks.filter(pa.array(~single)).to_pylist()]
        pieces_of = np.ones(len(chunks), np.int64)
        pieces_of[~single] = [len(pieces) for pieces in split]
        several = np.flatnonzero(~single)
        pieces = pa.concat_arrays([chunks.filter(pa.array(single)), pa.array([p for own in split for p in own], pa.string())])
        owner = np.concatenate([np.flatnonzero(single), np.repeat(several, pieces_of[several])])
        pieces = pieces.take(pa.array(np.argsort(owner, kind="stable")))
        sizes = pc.binary_length(pieces).to_numpy().astype(np.int64)
        data = np.frombuffer(b"".join(pieces.cast(pa.binary()).to_pylist()), np.uint8)
        ids, counts = self.encode_pieces(data, sizes)
        return ids, np.bincount(np.repeat(np.arange(len(chunks)), pieces_of), counts, len(chunks)).astype(np.int64)

    def _encode_plain(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        chunks = distinct_chunks(texts)
        at = pc.index_in(chunks.distinct, value_set=self.known).fill_null(-1).to_numpy().astype(np.int64)
        if self.known.nbytes + self.ids.nbytes > KEPT_BYTES:
            self._forget()
            at[:] = -1
        new = chunks.distinct.filter(pa.array(at < 0))
        at[at < 0] = len(self.known) + np.arange(len(new))
        ids, counts = self.encode_chunks(new)
        self.known = pa.concat_arrays([self.known, new])
        self.ids, self.counts = np.append(self.ids, ids), np.append(self.counts, counts)
        ids, ends = gather(self.ids, self.counts, at[chunks.index])
        return ids, ends[chunks.offsets]

    def encode(self, texts: pa.Array) -> pa.Array:
        """The ids of each text as little-endian unsigned 32-bit integers; a null counts as empty."""
        texts = texts.cast(pa.string()).fill_null("")
        marked = np.zeros(len(texts), bool)
        for content in self.special:
            marked |= pc.match_substring(texts, content).to_numpy(zero_copy_only=False)
        if not marked.any():
            ids, offsets = self._encode_plain(texts)
        else:
            parts = [self.special_split.split(text) if own else [text] for text, own in zip(texts.to_pylist(), marked)]
            flat = [part for own in parts for part in own]
            plain = pa.array(["" if part in self.special else part for part in flat], pa.string())
            ids, ends = self._encode_plain(plain)
            places = [n for n, part in enumerate(flat) if part in self.special]
            added = np.zeros(len(flat) + 1, np.int64)
            added[np.array(places, np.int64) + 1] = 1
            ids = np.insert(ids, ends[places], [self.special[flat[n]] for n in places])
            offsets = (ends + np.cumsum(added))[np.append(0, np.cumsum([len(own) for own in parts]))]
        ids = np.ascontiguousarray(ids, "<u4")
        buffers = [None, pa.py_buffer((offsets * 4).astype(np.int32)), pa.py_buffer(ids)]
        return pa.BinaryArray.from_buffers(pa.binary(), len(texts), buffers)

    def decode(self, ids: pa.Array) -> pa.Array:
        """The text of each row of ids; bytes that are no UTF-8 become U+FFFD, a null stays null."""
        flat = np.frombuffer(b"".join(row or b"" for row in ids.to_pylist()), "<u4")
        data, ends = gather(self.bytes, self.lengths, flat)
        offsets = ends[np.append(0, np.cumsum(pc.binary_length(ids).fill_null(0).to_numpy() // 4))]
        data = data.tobytes()
        texts = [data[a:b].decode("utf-8", "replace") for a, b in zip(offsets[:-1], offsets[1:])]
        return pa.array(texts, pa.string(), mask=ids.is_null().to_numpy(zero_copy_only=False))


@lru_cache(maxsize=2)
def codec(tokenizer: bytes, special: bool) -> PairBpe:
    """One codec for each tokenizer file and Python worker."""
    return PairBpe(tokenizer, special)


def encode_texts(
    docs: DataFrame, tokenizer: str, special: bool = True, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The token ids of every whole text, as ``id_col`` and ``ids`` (binary, little-endian unsigned 32-bit integers).

    ``tokenizer`` is the path of a byte-level BPE tokenizer file on the machine that
    plans the job; its content travels with the tasks. Truncation and padding set
    there are not used, and no tokens are added around a text. With ``special``, the
    strings of added tokens become their ids. Null and empty texts have no ids;
    repeated rows and null identifiers stay, each with its ids; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_vocabulary(tokenizer))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = codec(shared.value, special)
        for batch in batches:
            for part in slices(batch, "text"):
                yield pa.record_batch([part["id"], bpe.encode(part["text"])], names=["id", "ids"])

    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(encode, f"id {kind}, ids binary").withColumnRenamed("id", id_col)


def decode_texts(encoded: DataFrame, tokenizer: str, id_col: str = "doc_id") -> DataFrame:
    """``id_col``, ``ids`` and the text that the ids stand for, added tokens included, as ``decoded``."""
    shared = encoded.sparkSession.sparkContext.broadcast(read_vocabulary(tokenizer))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = codec(shared.value, True)
        for batch in batches:
            for start in range(0, len(batch), DECODED_ROWS):
                part = batch.slice(start, DECODED_ROWS)
                yield pa.record_batch([part["id"], part["ids"], bpe.decode(part["ids"])], names=["id", "ids", "decoded"])

    rows = encoded.select(encoded[id_col].alias("id"), "ids")
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(decode, f"id {kind}, ids binary, decoded string").withColumnRenamed("id", id_col)
