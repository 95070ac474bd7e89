"""Text probabilities from a log-frequency Bloom filter of n-gram counts.

The filter holds how often training texts have each pair of neighbouring words, and
a second one how often the corpus's words have each run of up to five letters. A count
is stored as its logarithm: the run is entered once for each level up to it, and probing
level after level until one is missing gives the count back. The filter of letters goes to
every worker. That of pairs has room for every pair, however many there are: each range
of hashes has a part of its own, made and probed where the range is counted, and the units
of text get back the levels of their pairs.

A word's probability after the one before it smooths the count of the pair by the word's
own probability. How much weight the pair gets is what suits the training texts best,
each token left out of the counts in turn. The word's own probability comes from exact
counts, smoothed by the probability of its letters. Words that training never saw share
the probability of the words seen once, each by the probability of its letters.

Each distinct word is counted, spelt and scored once for the whole corpus, in the
range of hashes it falls in; the units of text that hold it get the result back.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starbuild.llm.chunks import PLAIN, gather, slices
from starbuild.llm.key_sums import PACKED, each_row, key_ranges, pack, total
from starbuild.llm.tables import written
from starbuild.llm.words import SPACE, mix, span_hashes, split_words, sums

UNIT_BYTES = 2 << 20
ORDER = 5
LETTER_BITS = 1 << 28
#: Each range of word pairs has a filter with so many bits for each entered level, and so many at least.
BITS_A_LEVEL = 10
LEAST_PAIR_BITS = 1 << 16
REGIONS = 64
PROBES = 4
LEVELS_PER_DOUBLING = 2
MOST_LEVELS = 63 * LEVELS_PER_DOUBLING
SMOOTHING = 2.0
SPELLED_SHARE = 0.1
BLOCK_LETTERS = 1 << 19
#: How many tokens after a word its neighbour's own probability weighs.
STRENGTHS = (8.0, 128.0, 2048.0, 1e7)
#: Keys of word pairs keep 44 bits, which their differences pack well.
PAIR_MASK = ~np.uint64(0xFFFFF)
TEXT_START, TEXT_END = mix(np.array([1, 2], np.uint64))

#: A unit's texts as numbers of its distinct words, which are sorted by hash and cut into ranges.
UNITS = (
    "unit long, doc_ids array<long>, held array<boolean>, word_ends binary, words binary, "
    "cuts binary, counts binary, letters binary, lengths binary"
)
UNIT_SCHEMA = pa.schema(
    [("unit", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("held", pa.list_(pa.bool_()))]
    + [(name, pa.binary()) for name in ("word_ends", "words", "cuts", "counts", "letters", "lengths")]
)
WORDS = "unit long, range int, counts binary, letters binary, lengths binary"
#: Of a range either its distinct words (unit -1) or the places of a unit's words among them.
RANGES = "unit long, range int, places binary, totals binary, letters binary, lengths binary"
VALUES = "unit long, range int, totals binary, chances binary"
PAIRS = "unit long, range int, keys binary, counts binary"
PAIR_LEVELS = "unit long, range int, levels binary"


def squeeze(values: np.ndarray, kind: type) -> bytes:
    """Numbers compressed with their bytes of equal weight side by side."""
    planes = np.ascontiguousarray(values, kind).view(np.uint8).reshape(-1, np.dtype(kind).itemsize).T
    return zstandard.ZstdCompressor().compress(planes.tobytes())


def expand(packed: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


class BloomCounts(NamedTuple):
    """A filter in one or ``REGIONS`` regions, so that each region can be filled by a task of its own."""

    bits: np.ndarray
    regions: int = 1

    @staticmethod
    def places(keys: np.ndarray, level: int, size: int) -> Iterator[np.ndarray]:
        """The bits of a run at a level, within its region of ``size`` bits."""
        mixed = mix(keys + np.uint64(level))
        step = mix(mixed) | np.uint64(1)
        for probe in range(PROBES):
            yield (mixed + np.uint64(probe) * step) % np.uint64(size)

    @staticmethod
    def levels(counts: np.ndarray) -> np.ndarray:
        return (1 + np.floor(LEVELS_PER_DOUBLING * np.log2(np.maximum(counts, 1)) + 1e-9)).astype(np.int32)

    @staticmethod
    def region(keys: np.ndarray, levels: np.ndarray, size: int) -> bytes:
        """A region of ``size`` bits with every key entered at each level up to its own."""
        bits = np.zeros(size, bool)
        for level in range(1, int(levels.max(initial=0)) + 1):
            for place in BloomCounts.places(keys[levels >= level], level, size):
                bits[place] = True
        return np.packbits(bits, bitorder="little").tobytes()

    def level(self, keys: np.ndarray) -> np.ndarray:
        """The highest level of each run; one that was never entered has almost always 0."""
        levels, left = np.zeros(len(keys), np.uint8), np.arange(len(keys))
        size = len(self.bits) * 8 // self.regions
        start = (keys >> np.uint64(58)) % np.uint64(self.regions) * np.uint64(size)
        for level in range(1, MOST_LEVELS + 1):
            found = np.ones(len(left), bool)
            for place in self.places(keys[left], level, size):
                at = start[left] + place
                found &= (self.bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 > 0
            left = left[found]
            levels[left] = level
            if not len(left):
                break
        return levels

    @staticmethod
    def counts(levels: np.ndarray) -> np.ndarray:
        """The counts that levels stand for."""
        return np.where(levels > 0, 2 ** ((levels - 0.5) / LEVELS_PER_DOUBLING), 0)


def letter_runs(letters: np.ndarray, lengths: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """For each order the keys of the runs that end at each letter, and each word's first place.

    A word stands between a start and an end mark. A run that would reach beyond
    the start has the key 0.
    """
    ends = np.cumsum(lengths + 2)
    first = ends - lengths - 2
    text = np.full(int(ends[-1]) if len(ends) else 0, 0x20, np.uint8)
    inner = np.ones(len(text), bool)
    inner[first] = inner[ends - 1] = False
    text[inner] = letters
    text[ends - 1] = 0x0A
    place = np.arange(len(text)) - np.repeat(first, lengths + 2)
    runs, packed = [], np.zeros(len(text), np.uint64)
    for order in range(1, ORDER + 1):
        shifted = np.zeros(len(text), np.uint64)
        shifted[order - 1 :] = text[: max(0, len(text) - order + 1)]
        packed = packed | (shifted << np.uint64(8 * (order - 1)))
        runs.append(np.where(place >= order - 1, mix(packed | np.uint64(order << 56)), 0).astype(np.uint64))
    return runs, first


def blocks(letters: np.ndarray, lengths: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
    """Consecutive words with a bounded number of letters, or one longer word, and their letters."""
    ends = np.append(0, np.cumsum(lengths))
    start = 0
    while start < len(lengths):
        end = max(start + 1, int(np.searchsorted(ends, ends[start] + BLOCK_LETTERS, "right")) - 1)
        yield slice(start, end), letters[ends[start] : ends[end]]
        start = end


def spelled(filter_: BloomCounts, letters: np.ndarray, lengths: np.ndarray, everything: int) -> np.ndarray:
    """The natural logarithm of each word's probability, letter by letter; ``everything`` counts all letters seen."""
    runs, first = letter_runs(letters, lengths)
    place, keys = pd.factorize(np.concatenate(runs))
    counts = np.where(keys == 0, 0, filter_.counts(filter_.level(keys)))[place].reshape(ORDER, -1)
    chance = (counts[0] + SMOOTHING / 256) / (everything + SMOOTHING)
    for order in range(1, ORDER):
        context = np.append(0, counts[order - 1][:-1])
        known = runs[order] != 0
        better = (np.minimum(counts[order], context) + SMOOTHING * chance) / (context + SMOOTHING)
        chance = np.where(known, better, chance)
    logs = np.log(np.minimum(chance, 1))
    logs[first] = 0
    return np.add.reduceat(logs, first)


def read_units(docs: DataFrame, held: Column, ranges: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Texts in units of many documents: each unit's distinct words, their training counts, and the texts as word numbers."""
    borders = np.arange(1, ranges, dtype=np.uint64) << np.uint64(64 - (ranges.bit_length() - 1))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unit = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in slices(batch, "text", UNIT_BYTES):
                words = split_words(part["text"])
                place, keys = pd.factorize(words.hashes)
                order = np.argsort(keys)
                rank = np.empty(len(keys), np.int64)
                rank[order] = np.arange(len(keys))
                place = rank[place]
                sample = np.zeros(len(keys), np.int64)
                sample[place] = np.arange(len(place))
                # a word's letters are its bytes up to white space, the next word or the end
                bounds = np.append(words.starts, len(words.data))
                lengths = sums(~SPACE[words.data], bounds)
                letters, _ = gather(PLAIN[words.data], np.diff(np.append(0, bounds)), sample + 1)
                known = np.repeat(~part["held"].to_numpy(zero_copy_only=False), np.diff(words.offsets))
                row = {
                    "unit": unit,
                    "doc_ids": part["id"].to_pylist(),
                    "held": part["held"].to_pylist(),
                    "word_ends": squeeze(words.offsets[1:], np.int64),
                    "words": squeeze(place, np.int32),
                    "cuts": squeeze(np.searchsorted(keys[order], borders), np.int32),
                    "counts": squeeze(np.bincount(place[known], minlength=len(keys)), np.int32),
                    "letters": squeeze(letters[~SPACE[letters]], np.uint8),
                    "lengths": squeeze(lengths[sample], np.int32),
                }
                yield pa.RecordBatch.from_pylist([row], schema=UNIT_SCHEMA)
                unit += 1

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), held.alias("held"))
    return rows.mapInArrow(read, UNITS)


def count_words(units: DataFrame) -> DataFrame:
    """The distinct words of all units with their training counts, range by range, and each unit's places among them."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in each_row(batches):
            counts, lengths = expand(row["counts"], np.int32), expand(row["lengths"], np.int32)
            letters, cuts = expand(row["letters"], np.uint8), expand(row["cuts"], np.int32)
            ends = np.append(0, np.cumsum(lengths, dtype=np.int64))
            cuts = [0, *cuts.tolist(), len(lengths)]
            spans = [(n, a, b) for n, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if b > a]
            columns = {
                "unit": pa.repeat(pa.scalar(row["unit"], pa.int64()), len(spans)),
                "range": pa.array([n for n, _, _ in spans], pa.int32()),
                "counts": pa.array([squeeze(counts[a:b], np.int32) for _, a, b in spans], pa.binary()),
                "letters": pa.array([squeeze(letters[ends[a] : ends[b]], np.uint8) for _, a, b in spans], pa.binary()),
                "lengths": pa.array([squeeze(lengths[a:b], np.int32) for _, a, b in spans], pa.binary()),
            }
            yield pa.record_batch(columns)

    def add(group: pa.Table) -> pa.Table:
        letters, parts, counts = (
            [expand(own, kind) for own in group[name].to_pylist()] for name, kind in (("letters", np.uint8), ("lengths", np.int32), ("counts", np.int32))
        )
        letters, lengths = np.concatenate(letters), np.concatenate(parts).astype(np.int64)
        hashes = span_hashes(letters, np.cumsum(lengths) - lengths)
        _, sample, place = np.unique(hashes, return_index=True, return_inverse=True)
        totals = np.bincount(place, np.concatenate(counts), len(sample)).astype(np.int64)
        ends = np.cumsum([len(own) for own in parts])
        places = [squeeze(part, np.int32) for part in np.split(place, ends[:-1])]
        none = [None] * len(places)
        columns = {
            "unit": [-1, *group["unit"].to_pylist()],
            "range": pa.array([group["range"][0].as_py()] * (len(places) + 1), pa.int32()),
            "places": pa.array([None, *places], pa.binary()),
            "totals": pa.array([totals.tobytes(), *none], pa.binary()),
            "letters": pa.array([gather(letters, lengths, sample)[0].tobytes(), *none], pa.binary()),
            "lengths": pa.array([lengths[sample].tobytes(), *none], pa.binary()),
        }
        return pa.table(columns)

    dealt = units.select("unit", "cuts", "counts", "letters", "lengths").mapInArrow(deal, WORDS)
    return dealt.groupBy("range").applyInArrow(add, RANGES)


def range_words(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The training counts, letters and lengths of a range's distinct words."""
    return tuple(np.frombuffer(row[name], kind) for name, kind in (("totals", np.int64), ("letters", np.uint8), ("lengths", np.int64)))


def train_filter(vocabulary: DataFrame) -> BloomCounts:
    """A filter of the letter runs of all training words."""

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in each_row(batches):
            totals, letters, lengths = range_words(row)
            for words, own in blocks(letters, lengths):
                keys, first = letter_runs(own, lengths[words])
                # a start mark counts only alone, as the context of every first letter
                weights = np.repeat(totals[words], lengths[words] + 2)
                inner = weights.copy()
                inner[first] = 0
                place, distinct = pd.factorize(np.concatenate(keys))
                seen = np.bincount(place, np.concatenate([weights, *[inner] * (ORDER - 1)]), len(distinct))
                entered = (distinct != 0) & (seen > 0)
                distinct, seen = distinct[entered], seen[entered]
                order = np.argsort(distinct)
                yield pack(row["range"], distinct[order], seen[order], REGIONS)

    def fill(group: pa.Table) -> pa.Table:
        keys, counts, _ = total(group)
        return pa.table({"range": group["range"][:1], "bits": [BloomCounts.region(keys, BloomCounts.levels(counts), LETTER_BITS // REGIONS)]})

    filled = vocabulary.mapInArrow(runs, PACKED).groupBy("range").applyInArrow(fill, "range int, bits binary")
    # the filled regions, of a fixed size together, are all that reaches the driver
    bits = np.zeros((REGIONS, LETTER_BITS // REGIONS // 8), np.uint8)
    for row in filled.toLocalIterator():
        bits[row["range"]] = np.frombuffer(row["bits"], np.uint8)
    return BloomCounts(bits.ravel(), REGIONS)


class WordPairs(NamedTuple):
    """The pairs of neighbouring tokens in a unit, each text between a start and an end.

    ``first`` has the place of each text's start, ``inner`` tells words from marks,
    ``places`` are those where pairs end, ``keys`` their hashes, and ``lengths`` the
    number of tokens of each text with its start and end.
    """

    first: np.ndarray
    inner: np.ndarray
    places: np.ndarray
    keys: np.ndarray
    lengths: np.ndarray


def word_pairs(row: dict) -> WordPairs:
    sizes = expand(row["lengths"], np.int32).astype(np.int64)
    hashes = span_hashes(expand(row["letters"], np.uint8), np.cumsum(sizes) - sizes)
    lengths = np.diff(np.append(0, expand(row["word_ends"], np.int64))) + 2
    ends = np.cumsum(lengths)
    first = ends - lengths
    tokens = np.empty(int(ends[-1]), np.uint64)
    inner = np.ones(len(tokens), bool)
    inner[first] = inner[ends - 1] = False
    tokens[first], tokens[ends - 1], tokens[inner] = TEXT_START, TEXT_END, hashes[expand(row["words"], np.int32)]
    later = np.ones(len(tokens), bool)
    later[first] = False
    places = np.flatnonzero(later)
    return WordPairs(first, inner, places, mix(mix(tokens[places - 1]) + tokens[places]) & PAIR_MASK, lengths)


def squeeze_keys(keys: np.ndarray) -> bytes:
    """Sorted keys as their differences."""
    return squeeze(np.diff(keys, prepend=np.uint64(0)), np.uint64)


def expand_keys(packed: bytes) -> np.ndarray:
    return np.cumsum(expand(packed, np.uint64), dtype=np.uint64)


def pair_levels(units: DataFrame, ranges: int) -> DataFrame:
    """How often training texts have each distinct pair of a unit, as levels of a filter, in the order of their keys."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in each_row(batches):
            pairs = word_pairs(row)
            known = np.repeat(~np.array(row["held"], bool), pairs.lengths)[pairs.places]
            keys, place = np.unique(pairs.keys, return_inverse=True)
            dealt = pack(row["unit"], keys, np.bincount(place[known], minlength=len(keys)), ranges)
            columns = [
                dealt["unit"],
                dealt["range"],
                pa.array([squeeze_keys(np.frombuffer(own, np.uint64)) for own in dealt["keys"].to_pylist()], pa.binary()),
                pa.array([squeeze(np.frombuffer(own, np.int64), np.int32) for own in dealt["counts"].to_pylist()], pa.binary()),
            ]
            yield pa.record_batch(columns, names=dealt.schema.names)

    def probe(group: pa.Table) -> pa.Table:
        parts = [expand_keys(own) for own in group["keys"].to_pylist()]
        ends = np.cumsum([len(own) for own in parts])
        keys, place = np.unique(np.concatenate(parts), return_inverse=True)
        counts = np.bincount(place, np.concatenate([expand(own, np.int32) for own in group["counts"].to_pylist()]))
        entered = counts > 0
        levels = BloomCounts.levels(counts[entered])
        size = max(LEAST_PAIR_BITS, -(-int(levels.sum(dtype=np.int64)) * BITS_A_LEVEL // 8) * 8)
        filter_ = BloomCounts(np.frombuffer(BloomCounts.region(keys[entered], levels, size), np.uint8))
        found = np.split(filter_.level(keys)[place], ends[:-1])
        return pa.table([group["unit"], group["range"], pa.array([squeeze(own, np.uint8) for own in found], pa.binary())], names=["unit", "range", "levels"])

    dealt = units.select("unit", "held", "word_ends", "words", "letters", "lengths").mapInArrow(deal, PAIRS)
    return dealt.groupBy("range").applyInArrow(probe, PAIR_LEVELS)


def after_neighbour(
    alone: np.ndarray, single: np.ndarray, pairs: WordPairs, counts: np.ndarray, left_out: int = 0
) -> Iterator[np.ndarray]:
    """For each of ``STRENGTHS`` how many times likelier, as log10, the token before makes each token.

    ``alone`` has the tokens' own probabilities, ``single`` their counts and
    ``counts`` those of the pairs. ``left_out`` is taken from every count.
    """
    before, both = np.zeros(len(alone)), np.zeros(len(alone))
    before[pairs.places] = np.maximum(single[pairs.places - 1] - left_out, 0)
    both[pairs.places] = np.minimum(np.maximum(counts - left_out, 0), before[pairs.places])
    # a word too long for its probability to be a number was never seen after any other
    alone = np.maximum(alone, 1e-300)
    for strength in STRENGTHS:
        yield np.log10((both / alone + strength) / (before + strength))


def score_texts(docs: DataFrame, held: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every whole text with a model of the texts that are not ``held`` out.

    Tokens are words and one end for each text; a null text has the end alone.
    Returns ``id_col``, ``held_out``, ``n_tokens``, ``n_known`` (seen in training),
    ``train_tokens``, ``base_score`` (exact word counts with one added) and
    ``score`` (each token after the one before it), both as log10 probabilities of the
    text. Repeated rows are scored
    each; other columns are ignored. Without training texts every word is
    unknown.
    """
    spark = docs.sparkSession
    units = written(read_units(docs, held, key_ranges(spark), id_col, text_col), "word-units")
    known = written(count_words(units), "word-counts")
    vocabulary = known.where("unit = -1").select("range", "totals", "letters", "lengths")
    ends = units.select(F.explode("held").alias("held")).where("not held").count()

    def size(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in each_row(batches):
            totals, _, lengths = range_words(row)
            found = [totals.sum(), (totals > 0).sum(), (totals == 1).sum(), (totals * (lengths + 1)).sum()]
            yield pa.record_batch([[int(value)] for value in found], names=["tokens", "distinct", "single", "letters"])

    sizes = vocabulary.mapInArrow(size, "tokens long, distinct long, single long, letters long")
    sizes = sizes.agg(*[F.sum(name) for name in sizes.columns]).first()
    tokens, distinct, single, everything = (int(value or 0) for value in sizes)
    unknown = (single + 1) / (tokens + 2)
    n, v = tokens + ends, distinct + (ends > 0)
    shared = spark.sparkContext.broadcast(train_filter(vocabulary).bits)

    def value(group: pa.Table) -> pa.Table:
        filter_ = BloomCounts(shared.value, REGIONS)
        rows = group.to_pylist()
        totals, letters, lengths = range_words(next(row for row in rows if row["unit"] == -1))
        spelling = np.concatenate([spelled(filter_, own, lengths[words], everything) for words, own in blocks(letters, lengths)])
        chances = np.log10(unknown) + spelling / np.log(10)
        seen = totals > 0
        share = (1 - SPELLED_SHARE) * totals[seen] / max(tokens, 1) + SPELLED_SHARE * np.exp(spelling[seen])
        chances[seen] = np.log10((1 - unknown) * share)
        chances = chances.astype(np.float32)
        rows = [(row["unit"], expand(row["places"], np.int32)) for row in rows if row["unit"] != -1]
        columns = {
            "unit": [unit for unit, _ in rows],
            "range": pa.array([group["range"][0].as_py()] * len(rows), pa.int32()),
            "totals": [squeeze(totals[places], np.int64) for _, places in rows],
            "chances": [squeeze(chances[places], np.float32) for _, places in rows],
        }
        return pa.table(columns)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in each_row(batches):
            parts = sorted(row["parts"] or [], key=lambda part: part["range"])
            counts = np.concatenate([expand(part["totals"], np.int64) for part in parts] or [np.empty(0, np.int64)])
            chances = np.concatenate([expand(part["chances"], np.float32) for part in parts] or [np.empty(0)]).astype(float)
            base = np.log10((counts + 1) / (n + v + 1))
            place = expand(row["words"], np.int32)
            offsets = np.append(0, expand(row["word_ends"], np.int64))
            own, stop = np.diff(offsets), (ends + 0.5) / (n + 1)
            pairs = word_pairs(row)
            levels = [expand(part["levels"], np.uint8) for part in sorted(row["pairs"], key=lambda part: part["range"])]
            levels = np.concatenate(levels)[np.unique(pairs.keys, return_inverse=True)[1]]
            # the first level alone has pairs that were seen once, no more
            found = np.where(levels == 1, 1, BloomCounts.counts(levels))
            logs, single = np.full(len(pairs.inner), np.log10(stop)), np.full(len(pairs.inner), ends)
            logs[pairs.inner], single[pairs.inner] = chances[place] + np.log10(1 - stop), counts[place]
            logs[pairs.first] = 0
            bounds = np.append(0, np.cumsum(pairs.lengths))
            alone, plain = 10**logs, sums(logs, bounds)
            scores = [plain + sums(gain, bounds) for gain in after_neighbour(alone, single, pairs, found)]
            known = ~np.array(row["held"], bool)
            fits = [float(sums(gain, bounds)[known].sum()) for gain in after_neighbour(alone, single, pairs, found, left_out=1)]
            columns = {
                "id": pa.array(row["doc_ids"], pa.int64()),
                "held_out": pa.array(row["held"], pa.bool_()),
                "n_tokens": own + 1,
                "n_known": sums((counts > 0)[place], offsets) + int(ends > 0),
                "train_tokens": np.full(len(own), n),
                "base_score": sums(base[place], offsets) + np.log10((ends + 1) / (n + v + 1)),
                "scores": pa.array(list(np.transpose(scores)), pa.list_(pa.float64())),
                "fits": pa.array([fits, *[None] * (len(own) - 1)], pa.list_(pa.float64())),
            }
            yield pa.record_batch(columns)

    values = known.groupBy("range").applyInArrow(value, VALUES)
    parts = values.groupBy("unit").agg(F.collect_list(F.struct("range", "totals", "chances")).alias("parts"))
    texts = units.select("unit", "doc_ids", "held", "word_ends", "words", "letters", "lengths")
    neighbours = pair_levels(units, key_ranges(spark)).groupBy("unit").agg(F.collect_list(F.struct("range", "levels")).alias("pairs"))
    rows = texts.join(parts, "unit", "left").join(neighbours, "unit")
    result = (
        "id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, "
        "scores array<double>, fits array<double>"
    )
    scored = written(rows.mapInArrow(score, result), "text-scores")
    fits = scored.agg(*[F.sum(F.col("fits")[k]) for k in range(len(STRENGTHS))]).first()
    best = int(np.argmax([value or 0 for value in fits]))
    return scored.withColumn("score", F.col("scores")[best]).drop("scores", "fits").withColumnRenamed("id", id_col)
