"""Near-duplicate texts by the Jaccard similarity of their word shingles.

Two sets that are similar enough share a shingle among the first few of each,
under any common order of all shingles. Orders that put rare shingles first make
such a match telling. Texts must match under several orders: for each order, texts
that are chained by shared first shingles form a class, and only texts that are in
the same class under every order are compared. Pairs are never listed; within
such a cell, whole sets are compared until it is clear which texts belong together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starbuild.llm.chunks import gather, slices
from starbuild.llm.components import connected_components
from starbuild.llm.key_sums import each_row, key_ranges
from starbuild.llm.tables import written
from starbuild.llm.words import BASE, distinct, mix, owners, shingles, split_words

UNIT_BYTES = 4 << 20
ORDERS = 2
CELL_SETS = 8_192
BROADCAST_ROWS = 2_000_000

POSTINGS = "unit long, range int, tokens binary, owners binary, doc_ids array<long>, texts array<long>, sizes array<long>, sets array<long>"
POSTING_SCHEMA = pa.schema(
    [("unit", pa.int64()), ("range", pa.int32()), ("tokens", pa.binary()), ("owners", pa.binary())]
    + [(name, pa.list_(pa.int64())) for name in ("doc_ids", "texts", "sizes", "sets")]
)


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    return distinct(*shingles(split_words(texts), size))


def set_ids(tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One number for each set, equal for equal sets."""
    total = np.append(np.uint64(0), np.cumsum(mix(tokens ^ np.uint64(BASE)), dtype=np.uint64))
    sizes = np.diff(offsets).astype(np.uint64)
    return mix((total[offsets[1:]] - total[offsets[:-1]]) ^ mix(sizes)).view(np.int64)


def linked_groups(tokens: np.ndarray, offsets: np.ndarray, percent: int) -> np.ndarray:
    """For each set the first set that it is chained to by similar sets.

    A set that was reached is compared only with those not reached yet, so a large
    group that hangs together is settled after a few comparisons with all.
    """
    n, sizes = len(offsets) - 1, np.diff(offsets)
    _, terms = np.unique(tokens, return_inverse=True)
    leader = np.full(n, -1)

    def index(left: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        own = owners(offsets)
        kept = left[own]
        order = np.argsort(terms[kept], kind="stable")
        return own[kept][order], np.bincount(terms[kept], minlength=terms.max(initial=-1) + 1)

    left = np.ones(n, bool)
    holders, counts = index(left)
    indexed = n
    for seed in range(n):
        if not left[seed]:
            continue
        leader[seed], left[seed], queue = seed, False, [seed]
        while queue and left.any():
            one = queue.pop()
            if (now := int(left.sum())) * 2 < indexed:
                holders, counts = index(left)
                indexed = now
            found, _ = gather(holders, counts, terms[offsets[one] : offsets[one + 1]])
            common = np.bincount(found, minlength=n)
            near = np.flatnonzero(left & (100 * common >= percent * (sizes + sizes[one] - common)) & (common > 0))
            leader[near], left[near] = seed, False
            queue += near.tolist()
    return leader


def _texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id``, ``text`` and ``key``, which tells the texts of a repeated identifier apart."""
    text = F.col(text_col)
    return docs.select(F.col(id_col).cast("long").alias("id"), text.alias("text"), F.xxhash64(text).alias("key"))


def _first_shingles(docs: DataFrame, size: int, percent: int, id_col: str, text_col: str) -> DataFrame:
    """Every document with its set; where enough of it occurs elsewhere, also its first shingles in each order."""
    ranges = key_ranges(docs.sparkSession)
    bits = ranges.bit_length() - 1

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unit = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in slices(batch, "text", UNIT_BYTES):
                tokens, offsets = shingle_sets(part["text"], size)
                own = owners(offsets).astype(np.uint32)
                order = np.argsort(tokens)
                ordered = tokens[order]
                starts = np.arange(ranges, dtype=np.uint64) << np.uint64(64 - bits)
                cuts = np.append(np.searchsorted(ordered, starts), len(ordered))
                # the range gives the leading bits, 32 more tell shingles apart well enough for an order
                short = (ordered >> np.uint64(32 - bits)).astype(np.uint32)
                rows = [
                    {"unit": unit, "range": n, "tokens": short[a:b].tobytes(), "owners": own[order[a:b]].tobytes()}
                    for n, (a, b) in enumerate(zip(cuts[:-1], cuts[1:]))
                    if b > a
                ]
                about = {"unit": unit, "range": unit % ranges, "doc_ids": part["id"].to_pylist(), "texts": part["key"].to_pylist()}
                about |= {"sizes": np.diff(offsets).tolist(), "sets": set_ids(tokens, offsets).tolist()}
                yield pa.RecordBatch.from_pylist([*rows, about], schema=POSTING_SCHEMA)
                unit += 1

    def shared(group: pa.Table) -> pa.Table:
        """Keep the shingles that two documents or more hold, with how common they are."""
        about = group.filter(group["doc_ids"].is_valid())
        about = about.append_column("common", pa.nulls(len(about), pa.binary()))
        group = group.filter(group["doc_ids"].is_null())
        packed = group["tokens"].to_pylist()
        tokens = np.frombuffer(b"".join(packed), np.uint32)
        own = np.frombuffer(b"".join(group["owners"].to_pylist()), np.uint32)
        _, place, counts = np.unique(tokens, return_inverse=True, return_counts=True)
        common = np.log2(counts).astype(np.uint8)[place]
        kept, ends = counts[place] > 1, np.cumsum([len(p) // 4 for p in packed])
        rows = []
        for unit, number, a, b in zip(group["unit"].to_pylist(), group["range"].to_pylist(), [0, *ends], ends):
            own_kept = kept[a:b]
            if own_kept.any():
                parts = {"tokens": tokens[a:b], "owners": own[a:b], "common": common[a:b]}
                rows.append({"unit": unit, "range": number} | {k: v[own_kept].tobytes() for k, v in parts.items()})
        return pa.concat_tables([about, pa.Table.from_pylist(rows, schema=about.schema)])

    def choose(group: pa.Table) -> pa.Table:
        about = group.filter(group["doc_ids"].is_valid()).to_pylist()[0]
        group = group.filter(group["doc_ids"].is_null())
        columns = {"tokens": np.uint32, "owners": np.uint32, "common": np.uint8}
        short, own, common = (np.frombuffer(b"".join(group[c].to_pylist()), kind) for c, kind in columns.items())
        lengths = [len(p) // 4 for p in group["tokens"].to_pylist()]
        tokens = np.repeat(np.array(group["range"].to_pylist(), np.uint64), lengths) << np.uint64(32) | short
        sizes = np.array(about["sizes"], np.int64)
        needed = -(-percent * sizes // 100)
        found = np.bincount(own, minlength=len(sizes))
        # shingles that no other text holds come first in every order
        take = np.where((found >= needed) & (sizes > 0), found - needed + 1, 0)
        columns = {name: pa.array(about[c], pa.int64()) for name, c in (("doc_id", "doc_ids"), ("text_key", "texts"), ("set_id", "sets"))}
        columns["n_shingles"] = sizes
        for order in range(ORDERS):
            ranked = np.lexsort((mix(tokens + np.uint64(order * BASE % (1 << 64))), common, own))
            starts = np.append(0, np.cumsum(found))[:-1]
            place = np.arange(len(ranked)) - np.repeat(starts, found)
            first = tokens[ranked[place < np.repeat(take, found)]].astype(np.int64)
            ends = pa.array(np.append(0, np.cumsum(take)), pa.int32())
            columns[f"first_{order}"] = pa.ListArray.from_arrays(ends, pa.array(first))
        return pa.table(columns)

    postings = _texts(docs, id_col, text_col).mapInArrow(read, POSTINGS)
    kept = postings.groupBy("range").applyInArrow(shared, f"{POSTINGS}, common binary")
    firsts = ", ".join(f"first_{order} array<long>" for order in range(ORDERS))
    return kept.groupBy("unit").applyInArrow(choose, f"doc_id long, text_key long, set_id long, n_shingles long, {firsts}")


def _classes(sets: DataFrame, order: int) -> DataFrame:
    """Sets chained by shared first shingles under one order, as ``set_id`` and ``class_<order>``."""
    held = sets.select("set_id", F.explode(f"first_{order}").alias("token"))
    hubs = held.groupBy("token").agg(F.min("set_id").alias("hub"), F.max("set_id").alias("last"))
    edges = held.join(hubs.where("hub < last"), "token").select(F.col("set_id").alias("a"), F.col("hub").alias("b"))
    return connected_components(edges.distinct()).toDF("set_id", f"class_{order}")


def find_near_duplicates(
    docs: DataFrame, size: int = 5, percent: int = 75, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Groups of documents chained by a Jaccard similarity of at least ``percent``.

    Sets hold the distinct runs of ``size`` words, or the whole sequence of a
    shorter text. Returns ``id_col``, ``n_shingles`` and ``component_id``, the
    smallest identifier of the group. A text without words, or null, stands alone,
    and so does a row without identifier, which has no group. Rows that repeat an
    identifier are returned each, with the group of their own text; other columns are
    ignored.
    """
    spark = docs.sparkSession
    documents = written(_first_shingles(docs, size, percent, id_col, text_col), "first-shingles")
    firsts = [f"first_{order}" for order in range(ORDERS)]
    sets = documents.where((F.size("first_0") > 0) & F.col("doc_id").isNotNull()).groupBy("set_id")
    one_text = F.min(F.struct(F.col("doc_id").alias("id"), F.col("text_key").alias("key"))).alias("one")
    sets = written(sets.agg(one_text, *[F.any_value(c).alias(c) for c in firsts]).select("set_id", "one.*", *firsts), "shingle-sets")
    cells = sets.select("set_id", "id", "key")
    for order in range(ORDERS):
        cells = cells.join(_classes(sets, order), "set_id")
    names = [f"class_{order}" for order in range(ORDERS)]
    counts = cells.groupBy(names).agg(F.count("*").alias("n")).where("n > 1")
    # a cell beyond CELL_SETS is dealt into parts, and each two parts are compared in a task of their own
    parts = F.ceil(F.col("n") / CELL_SETS).cast("int")
    part = F.pmod(F.xxhash64("set_id"), parts).cast("int")
    members = written(
        cells.join(counts, names)
        .select("id", "key", "set_id", F.xxhash64(*names).alias("cell"), part.alias("part"), parts.alias("parts"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select("id", "key", "set_id", "cell", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high")),
        "shingle-cells",
    )
    few = members.count() <= BROADCAST_ROWS
    texts = _texts(docs, id_col, text_col).join(F.broadcast(members) if few else members, ["id", "key"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[tuple[int, int]] = set()
        for batch in batches:
            # rows that repeat both identifier and text give the same sets again
            places = list(zip(*(batch[c].to_pylist() for c in ("set_id", "low", "high"))))
            new = [place not in seen and not seen.add(place) for place in places]
            for rows in slices(batch.filter(pa.array(new, pa.bool_())), "text", UNIT_BYTES):
                tokens, offsets = shingle_sets(rows["text"], size)
                packed = pa.array([tokens[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:])], pa.binary())
                own = [rows[c] for c in ("set_id", "cell", "low", "high")]
                yield pa.record_batch([*own, packed], names=["set_id", "cell", "low", "high", "tokens"])

    def compare(group: pa.Table) -> pa.Table:
        packed = group["tokens"].to_pylist()
        offsets = np.append(0, np.cumsum([len(p) // 8 for p in packed]))
        own = group["set_id"].to_numpy()
        return pa.table({"a": own, "b": own[linked_groups(np.frombuffer(b"".join(packed), np.uint64), offsets, percent)]})

    compared = texts.mapInArrow(read, "set_id long, cell long, low int, high int, tokens binary")
    links = compared.groupBy("cell", "low", "high").applyInArrow(compare, "a long, b long")
    groups = connected_components(links.where("a != b")).toDF("set_id", "group")
    apart = (F.col("n_shingles") == 0) | F.col("doc_id").isNull()
    component = F.when(apart, F.col("doc_id")).otherwise(F.coalesce("component_id", "doc_id"))
    joined = documents.select("doc_id", "n_shingles", "set_id").join(groups, "set_id", "left")
    joined = joined.withColumn("group", F.coalesce("group", "set_id"))
    smallest = joined.where("n_shingles > 0 and doc_id is not null").groupBy("group").agg(F.min("doc_id").alias("component_id"), F.count("*").alias("n"))
    smallest = smallest.where("n > 1").drop("n")
    result = joined.join(smallest, "group", "left")
    return result.select(F.col("doc_id").alias(id_col), "n_shingles", component.alias("component_id"))
