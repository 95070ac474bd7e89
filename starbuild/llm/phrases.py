"""Phrases whose words occur together far more often than apart, by best-first growth.

The score of a phrase is its count over the counts of its two parts, at the cut that
is worst for it. A phrase never occurs more often than its beginning, so the count of
a beginning bounds the score of all that may grow from it. For each language, a floor
is set where enough two-word phrases lie above it, and only beginnings whose bound
reaches the floor grow by a word, which takes one pass over the texts for each length.
If too few phrases above the floor survive, it is lowered and the growth goes on from
the beginnings next in order. All scores above a floor are exact, so once enough
survive, ties included, nothing below can change the result.

Phrases to be counted are announced to the tasks as a table of bits. It has a fixed
largest size; hash collisions only bring in counts that nobody asks for.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starbuild.llm.chunks import PLAIN, slices, text_bytes
from starbuild.llm.tables import written
from starbuild.llm.words import BYTE_CODES, mix, owners, span_hashes

NO_LANGUAGE = "und"
LONGEST = 4
#: Scores count in these: a phrase that never occurs but whole has half of it.
SCALE = 2_000_000

SPACE = [0x20, 0x09]
STOPS = [*b".,;:!?", *range(0x0A, 0x0E)]
STOP = np.zeros(256, bool)
STOP[STOPS] = True
CODES = BYTE_CODES.copy()
CODES[SPACE + STOPS] = 0

FACTORS = mix(np.arange(11, 11 + LONGEST, dtype=np.uint64)) | np.uint64(1)
#: Texts are counted in slices of this size, which bounds the memory of a task.
TEXT_BYTES = 1 << 20
LEAST_BITS, MOST_BITS = 1 << 16, 1 << 28
BITS_A_KEY = 16


class Words(NamedTuple):
    """The words of many texts: hash, spelling, the piece each is in, and its text."""

    hashes: np.ndarray
    spelled: pa.Array
    piece: np.ndarray
    owner: np.ndarray


def read_words(texts: pa.Array) -> Words:
    data, text_offsets = text_bytes(texts)
    solid = CODES[data] != 0
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    first = text_offsets[:-1][np.diff(text_offsets) > 0]
    begins[first] = solid[first]
    starts = np.flatnonzero(begins)
    owner = owners(np.searchsorted(starts, text_offsets))
    letters = PLAIN[data[solid]]
    ends = np.append(np.cumsum(solid)[starts] - 1, len(letters)).astype(np.int32)
    spelled = pa.StringArray.from_buffers(len(starts), pa.py_buffer(ends), pa.py_buffer(letters))
    return Words(span_hashes(data, starts, CODES), spelled, np.cumsum(STOP[data])[starts] + owner, owner)


def language_keys(langs: pa.Array) -> np.ndarray:
    coded = langs.dictionary_encode()
    known = np.array([zlib.crc32(lang.encode()) for lang in coded.dictionary.to_pylist()], np.uint64)
    return mix(known)[coded.indices.to_numpy()] if len(known) else np.empty(0, np.uint64)


def run_keys(words: Words, languages: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash of the run of ``size`` words from each word on, with its language, and whether one piece holds it."""
    n = max(0, len(words.hashes) - size + 1)
    keys = languages[words.owner[:n]] + np.uint64(size)
    for k in range(size):
        keys = keys + words.hashes[k : k + n] * FACTORS[k]
    return mix(keys), words.piece[:n] == words.piece[size - 1 :]


class Wanted(NamedTuple):
    """Runs of ``size`` words, as bits at their hashes."""

    size: int
    bits: np.ndarray

    def holds(self, keys: np.ndarray) -> np.ndarray:
        at = keys & np.uint64(len(self.bits) * 8 - 1)
        return (self.bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def wanted(phrases: DataFrame, size: int) -> Wanted:
    """A table of bits for ``phrases`` (``lang``, ``phrase``) of ``size`` words, of at most 32 MB."""
    room = min(MOST_BITS, max(LEAST_BITS, 1 << (BITS_A_KEY * phrases.count()).bit_length()))

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = read_words(batch["phrase"])
            keys, _ = run_keys(words, language_keys(batch["lang"]), size)
            keys = keys[np.flatnonzero(np.diff(words.owner, prepend=-1))]
            yield pa.record_batch([pa.array((keys & np.uint64(room - 1)).astype(np.int64) + 1)], names=["place"])

    place = F.col("place")
    found = phrases.select("lang", "phrase").mapInArrow(places, "place long")
    packed = found.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")
    )
    bits = np.zeros(room // 8, np.uint8)
    for row in packed.toLocalIterator():
        start = (row["bucket"] - 1) * len(row["bits"])
        bits[start : start + len(row["bits"])] = np.frombuffer(row["bits"], np.uint8)[: len(bits) - start]
    return Wanted(size, bits)


def count_runs(docs: DataFrame, size: int, every: Wanted | None = None, any_of: tuple[tuple[int, Wanted], ...] = ()) -> DataFrame:
    """How often each language holds each run of ``size`` words, as ``lang``, ``phrase`` and ``a``.

    With ``every``, all its shorter runs must be wanted; of ``any_of``, one wanted run
    must lie at its place. Single words come with a row without a phrase, the count of all.
    """
    shared = docs.sparkSession.sparkContext.broadcast((every, any_of))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        every, any_of = shared.value
        for batch in batches:
            for part in slices(batch, "text", TEXT_BYTES):
                words, languages = read_words(part["text"]), language_keys(part["lang"])
                keys, whole = run_keys(words, languages, size)
                if every is not None:
                    inner = every.holds(run_keys(words, languages, every.size)[0])
                    whole &= reduce(np.logical_and, [inner[k : k + len(keys)] for k in range(size - every.size + 1)])
                if any_of:
                    found = [w.holds(run_keys(words, languages, w.size)[0])[at : at + len(keys)] for at, w in any_of]
                    whole &= reduce(np.logical_or, found)
                places = np.flatnonzero(whole)
                _, first, counts = np.unique(keys[places], return_index=True, return_counts=True)
                first = places[first]
                phrases = words.spelled.take(pa.array(first))
                if size > 1:
                    rest = [words.spelled.take(pa.array(first + k)) for k in range(1, size)]
                    phrases = pc.binary_join_element_wise(phrases, *rest, " ")
                langs = part["lang"].take(pa.array(words.owner[first]))
                yield pa.record_batch([langs, phrases, pa.array(counts)], names=["lang", "phrase", "a"])
                if size == 1:
                    per_text = pa.array(np.bincount(words.owner, minlength=len(part)))
                    yield pa.record_batch([part["lang"], pa.nulls(len(part), pa.string()), per_text], names=["lang", "phrase", "a"])

    counts = docs.mapInArrow(count, "lang string, phrase string, a long")
    return counts.groupBy("lang", "phrase").agg(F.sum("a").alias("a"))


def score(a: Column, parts: Column) -> Column:
    """The floor of SCALE * a / parts; decimals, since the product may pass 64 bits."""
    return F.call_function("div", a.cast("decimal(19,0)") * SCALE, parts)


def part(first: int, size: int) -> Column:
    """Some words of ``phrase``."""
    return F.array_join(F.slice(F.split("phrase", " "), first, size), " ")


def scored(runs: DataFrame, size: int, counts: dict[int, DataFrame]) -> DataFrame:
    """``runs`` with ``l``, ``r`` and ``score`` of the cut where the score is lowest; a cut with an uncounted part has none."""
    cuts = []
    for k in range(1, size):
        for side, first, length in (("l", 1, k), ("r", k + 1, size - k)):
            known = counts[length].select("lang", F.col("phrase").alias("_part"), F.col("a").alias(f"_{side}{k}"))
            runs = runs.withColumn("_part", part(first, length)).join(known, ["lang", "_part"], "left").drop("_part")
        l, r = F.col(f"_l{k}"), F.col(f"_r{k}")
        cuts.append(F.struct(score(F.col("a"), l + r).alias("score"), F.lit(k).alias("k"), l.alias("l"), r.alias("r")))
    known = F.filter(F.array(*cuts), lambda cut: cut["score"].isNotNull())
    runs = runs.withColumns({"_cut": F.array_min(known), "_cuts": F.size(known)})
    return runs.select("lang", "phrase", "a", "_cut.l", "_cut.r", "_cut.score", (F.col("_cuts") == size - 1).alias("settled"))


def mine_phrases(
    docs: DataFrame, least: int = 30, most: int = 2_000, covered: int = 80, text_col: str = "text", lang_col: str = "lang"
) -> DataFrame:
    """The ``most`` best phrases of two to four words of each language.

    Words are what stands between spaces, tabs and the signs ``. , ; : ! ?`` or line
    ends, with A-Z as a-z; no phrase spans a sign or a line end. A phrase counts from
    ``least`` occurrences on, unless a phrase one or two words longer that holds it
    occurs at least ``covered`` percent as often.

    Returns ``lang``, ``rank``, ``phrase``, ``a`` (its count), ``l`` and ``r`` (counts of
    its parts), ``n`` (all words of the language) and ``score``, ordered by score, count
    and phrase, so equal scores have a fixed order. A null language is ``und``; null and
    empty texts have no words; repeated rows count each; other columns are ignored.
    Without phrases, as in an empty table, no rows come back.
    """
    lang = F.coalesce(docs[lang_col], F.lit(NO_LANGUAGE)).alias("lang")
    docs = docs.select(lang, docs[text_col].alias("text"))
    often = F.col("a") >= least
    words = written(count_runs(docs, 1).where(often | F.col("phrase").isNull()), "phrases-1")
    totals = words.where("phrase is null").select("lang", F.col("a").alias("n"))
    counts = {1: words.where(often & F.col("phrase").isNotNull())}
    counts[2] = written(count_runs(docs, 2, wanted(counts[1], 1)).where(often), "phrases-2")
    pairs = written(scored(counts[2], 2, counts), "phrases-scored")
    frequent = wanted(counts[2], 2)

    def above(runs: DataFrame, floors: DataFrame, value: Column) -> DataFrame:
        return runs.join(floors, "lang").where(value >= F.col("floor")).select(runs.columns)

    def bound(runs: DataFrame) -> DataFrame:
        """The most that a phrase beginning with each run can score."""
        heads = counts[1].select("lang", F.col("phrase").alias("_head"), F.col("a").alias("_h"))
        runs = runs.select("lang", "phrase", "a", part(1, 1).alias("_head")).join(heads, ["lang", "_head"])
        return runs.select("lang", "phrase", score(F.col("a"), F.col("_h") + F.col("a")).alias("bound"))

    best_first = Window.partitionBy("lang").orderBy(F.desc("score"))
    reach = 2 * most
    while True:
        # the floor lets in the best pairs; it is 0 where a language has no more
        ranked = pairs.select("lang", "score", F.row_number().over(best_first).alias("_rank")).where(F.col("_rank") <= reach)
        floor = F.when(F.count(F.lit(1)) == reach, F.min("score")).otherwise(0)
        floors = written(ranked.groupBy("lang").agg(floor.alias("floor")), "phrases-floors")

        found = {2: above(pairs, floors, F.col("score"))}
        for size in (3, 4):
            shorter = pairs if size == 3 else triples
            growing = wanted(written(above(bound(shorter), floors, F.col("bound")), "phrases-growing"), size - 1)
            # what stands before a good phrase decides whether it survives
            after = wanted(found[size - 1], size - 1)
            runs = count_runs(docs, size, frequent, ((0, growing), (1, after))).where(often)
            counts[size] = written(runs, f"phrases-{size}")
            if size == 3:
                triples = written(scored(counts[3], 3, counts), "phrases-scored")
                found[3] = above(triples, floors, F.col("score"))
        quads = written(above(scored(counts[4], 4, counts), floors, F.col("score")), "phrases-scored")
        unknown = quads.where(~F.col("settled")).select("lang", part(2, 3).alias("phrase")).distinct()
        unknown = written(unknown.join(counts[3], ["lang", "phrase"], "left_anti"), "phrases-unknown")
        if not unknown.isEmpty():
            more = count_runs(docs, 3, frequent, ((0, wanted(unknown, 3)),)).join(unknown, ["lang", "phrase"], "left_semi")
            more = written(more, "phrases-more")
            quads = scored(quads.select("lang", "phrase", "a"), 4, counts | {3: counts[3].unionByName(more)})
            quads = above(quads.where("settled"), floors, F.col("score"))
        else:
            quads = quads.where("settled")

        holders = [
            counts[size].select("lang", part(first, size - 1).alias("phrase"), F.col("a").alias("_longer"))
            for size in (3, 4)
            for first in (1, 2)
        ]
        longer = reduce(DataFrame.unionByName, holders).groupBy("lang", "phrase").agg(F.max("_longer").alias("_longer"))
        shorter = found[2].unionByName(found[3]).join(longer, ["lang", "phrase"], "left")
        alone = F.col("_longer").isNull() | (F.col("_longer") * 100 < F.col("a") * covered)
        surviving = written(shorter.where(alone).drop("_longer").unionByName(quads), "phrases-surviving")
        enough = surviving.groupBy("lang").agg(F.count(F.lit(1)).alias("_found"))
        open_ = floors.join(enough, "lang", "left").where((F.col("floor") > 0) & (F.coalesce("_found", F.lit(0)) < most))
        if open_.isEmpty():
            break
        reach *= 4

    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = surviving.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
