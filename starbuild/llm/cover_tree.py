"""Exact near-duplicate embeddings by traversing two cover trees at once.

Vectors are dealt to blocks around centres. Each block gets a cover tree: nested
levels of nodes whose radii halve, with every vector within reach of a node at each
level. Two nodes whose distance exceeds both covering radii and the threshold hold
no link, so their subtrees are skipped; this first rules out whole blocks and then,
level by level, parts of the remaining pairs of blocks. Links are counted where
they are found and never listed.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starbuild.llm.components import connected_components
from starbuild.llm.key_sums import each_row
from starbuild.llm.tables import written

BLOCK_ROWS = 4_096
#: The most centres that vectors are dealt to; larger cells are split by hash.
CENTRES = 4_096
#: Block centres that one task compares with as many others.
SHEET_ROWS = 4_096
RADII = (1.0, 0.5, 0.25)
ROWS_AT_ONCE = 1_024
#: Distances that only rule out pairs are rounded up by this much.
SLACK = 1e-4

BLOCKS = (
    "block long, width int, ids array<long>, copies array<long>, vectors binary, "
    "centre array<double>, radius double, nodes array<array<int>>, parents array<array<int>>, reach array<array<double>>"
)


class Tree(NamedTuple):
    """Unit vectors with, for each level, the nodes, each node's parent a level up, and its covering radius."""

    ids: np.ndarray
    copies: np.ndarray
    vectors: np.ndarray
    nodes: list[np.ndarray]
    parents: list[np.ndarray]
    reach: list[np.ndarray]


def unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """All distances between unit vectors, in double precision: near copies lie closer than single precision can tell."""
    apart = left @ right.T
    apart *= -2
    apart += 2
    np.maximum(apart, 0, out=apart)
    return np.sqrt(apart, out=apart)


def build_levels(vectors: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray], list[np.ndarray]]:
    """Nodes, parents and covering radii of a cover tree; the last level holds all vectors."""
    apart = distances(vectors, vectors)
    nodes, holder = [], []
    centres: list[int] = []
    for radius in RADII:
        near = (apart[centres] <= radius).any(axis=0) if centres else np.zeros(len(vectors), bool)
        while not near.all():
            centres.append(int(np.argmin(near)))
            near |= apart[centres[-1]] <= radius
            near[centres[-1]] = True
        own = np.array(centres)
        nodes.append(own)
        holder.append(np.argmin(apart[own], axis=0))
    nodes.append(np.arange(len(vectors)))
    # a vector hangs below the nodes that hold its node, level by level
    place = [nodes[-1]]
    parents = [holder[-1]]
    for level in range(len(RADII) - 1, 0, -1):
        parents.insert(0, holder[level - 1][nodes[level]])
    parents.insert(0, np.zeros(len(nodes[0]), int))
    for level in range(len(RADII), 0, -1):
        place.insert(0, parents[level][place[0]])
    reach = []
    for own, below in zip(nodes, place):
        far = np.zeros(len(own))
        np.maximum.at(far, below, apart[own[below], np.arange(len(vectors))])
        reach.append(far)
    reach[-1][:] = 0
    return nodes, parents, reach


def links(one: Tree, two: Tree, cosine: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The rows and columns that may hold links, and whether each pair of them is linked."""
    within = np.sqrt(2 - 2 * cosine) + SLACK
    alive = np.ones((1, 1), bool)
    rows = columns = np.zeros(0, int)
    for level, (a, b) in enumerate(zip(one.nodes, two.nodes)):
        up_a, up_b = one.parents[level], two.parents[level]
        rows, columns = np.flatnonzero(alive.any(axis=1)[up_a]), np.flatnonzero(alive.any(axis=0)[up_b])
        if level == len(one.nodes) - 1 or not len(rows) or not len(columns):
            break
        limit = one.reach[level][rows][:, None] + two.reach[level][columns] + within
        near = distances(one.vectors[a[rows]], two.vectors[b[columns]]) <= limit
        near &= alive[np.ix_(up_a[rows], up_b[columns])]
        alive = np.zeros((len(a), len(b)), bool)
        alive[np.ix_(rows, columns)] = near
    linked = np.zeros((len(rows), len(columns)), bool)
    for start in range(0, len(rows), ROWS_AT_ONCE):
        part = slice(start, start + ROWS_AT_ONCE)
        linked[part] = one.vectors[rows[part]] @ two.vectors[columns].T >= cosine
    return rows, columns, linked


def chains(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row and column the first row that links chain it to, or -1."""
    rows, columns = np.full(linked.shape[0], -1), np.full(linked.shape[1], -1)
    for seed in np.flatnonzero(linked.any(axis=1)):
        if rows[seed] >= 0:
            continue
        rows[seed], new = seed, np.array([seed])
        while len(new):
            across = np.flatnonzero(linked[new].any(axis=0) & (columns < 0))
            columns[across] = seed
            new = np.flatnonzero(linked[:, across].any(axis=1) & (rows < 0))
            rows[new] = seed
    return rows, columns


def _packed(group: pa.Table) -> pa.Table:
    group = group.combine_chunks()
    width = group["width"][0].as_py()
    flat = group["vector"].combine_chunks().flatten().to_numpy()
    vectors = unit(flat.reshape(-1, width))
    nodes, parents, reach = build_levels(vectors)
    centre = vectors[nodes[0][0]]
    row = {
        "block": group["block"][0].as_py(),
        "width": width,
        "ids": group["id"].to_pylist(),
        "copies": group["copies"].to_pylist(),
        "vectors": vectors.tobytes(),
        "centre": centre.tolist(),
        "radius": float(distances(vectors, centre[None]).max()),
        "nodes": [n.tolist() for n in nodes],
        "parents": [p.tolist() for p in parents],
        "reach": [r.tolist() for r in reach],
    }
    return pa.Table.from_pylist([row], schema=BLOCK_SCHEMA)


BLOCK_SCHEMA = pa.schema(
    [
        ("block", pa.int64()),
        ("width", pa.int32()),
        ("ids", pa.list_(pa.int64())),
        ("copies", pa.list_(pa.int64())),
        ("vectors", pa.binary()),
        ("centre", pa.list_(pa.float64())),
        ("radius", pa.float64()),
        ("nodes", pa.list_(pa.list_(pa.int32()))),
        ("parents", pa.list_(pa.list_(pa.int32()))),
        ("reach", pa.list_(pa.list_(pa.float64()))),
    ]
)


def _tree(row: dict) -> Tree:
    vectors = np.frombuffer(row["vectors"], np.float64).reshape(-1, row["width"])
    levels = ([np.array(level) for level in row[name]] for name in ("nodes", "parents", "reach"))
    return Tree(np.array(row["ids"]), np.array(row["copies"]), vectors, *levels)


def _blocks(distinct: DataFrame, block_rows: int) -> DataFrame:
    """Blocks of at most about ``block_rows`` vectors around centres, each with its cover tree."""
    widths = {r["width"]: min(-(-r["n"] // block_rows), CENTRES) for r in distinct.groupBy("width").agg(F.count("*").alias("n")).collect()}
    centres = {
        width: unit(np.array([r["vector"] for r in distinct.where(F.col("width") == width).orderBy("key").limit(n).collect()]))
        for width, n in widths.items()
    }

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = [
                int(np.argmax(centres[width] @ unit(np.array([vector]))[0]))
                for width, vector in zip(batch["width"].to_pylist(), batch["vector"].to_pylist())
            ]
            yield pa.record_batch([*batch.columns, pa.array(cells, pa.int32())], names=[*batch.schema.names, "cell"])

    kinds = ", ".join(f"{name} {kind}" for name, kind in distinct.dtypes)
    placed = written(distinct.mapInArrow(nearest, f"{kinds}, cell int"), "vector-cells")
    sizes = placed.groupBy("width", "cell").agg(F.count("*").alias("n"))
    part = F.pmod(F.col("key"), F.ceil(F.col("n") / block_rows))
    dealt = placed.join(F.broadcast(sizes), ["width", "cell"]).withColumn("block", F.xxhash64("width", "cell", part))
    return written(dealt.drop("n").groupBy("block").applyInArrow(_packed, BLOCKS), "vector-blocks")


def _near_blocks(blocks: DataFrame, within: float) -> DataFrame:
    """Pairs of blocks, as ``first`` and ``second``, whose balls are near enough to hold links; each block with itself too.

    Centres lie on sheets by the hash of their block, and each task compares two sheets.
    """
    sheets = -(-blocks.count() // SHEET_ROWS) or 1
    sheet = F.pmod("block", F.lit(sheets)).cast("int")
    about = blocks.select("block", "width", "centre", "radius", sheet.alias("sheet"))
    other = F.explode(F.sequence(F.lit(0), F.lit(sheets - 1))).alias("other")
    facing = about.select("*", other).withColumns({"low": F.least("sheet", "other"), "high": F.greatest("sheet", "other")})

    def compare(group: pa.Table) -> pa.Table:
        low, high = group["low"][0].as_py(), group["high"][0].as_py()
        names, radii, sheet = (group[name].to_numpy() for name in ("block", "radius", "sheet"))
        centres = group["centre"].combine_chunks().flatten().to_numpy().reshape(len(group), -1)
        one, two = np.flatnonzero(sheet == low), np.flatnonzero(sheet == high)
        found = []
        for start in range(0, len(one), ROWS_AT_ONCE):
            part = one[start : start + ROWS_AT_ONCE]
            near = distances(centres[part], centres[two]) <= radii[part][:, None] + radii[two] + within
            a, b = np.nonzero(near)
            first, second = names[part[a]], names[two[b]]
            once = (first <= second) | (low != high)
            found.append(pa.table({"first": first[once], "second": second[once]}))
        return pa.concat_tables(found) if found else pa.table({"first": names[:0], "second": names[:0]})

    pairs = facing.groupBy("width", "low", "high").applyInArrow(compare, "first long, second long")
    return written(pairs, "near-blocks")


def find_near_vectors(
    vectors: DataFrame,
    cosine: float = 0.95,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Links between all vectors whose cosine is at least ``cosine``.

    Returns ``id_col``, ``n_links`` (other vectors linked directly),
    ``component_id`` (the smallest identifier reachable by links) and ``kept``
    (whether that is the vector itself). A vector that is null, empty or zero, or
    holds nulls, NaN or infinities, links with nothing, and vectors of different
    lengths do not link; nor does a row without identifier, which is kept and has
    no component. Rows that repeat an identifier count each; other columns are
    ignored.
    """
    value = F.transform(F.col(vector_col), lambda x: x.cast("double") + F.lit(0.0))
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    sound = F.coalesce(finite & F.exists(value, lambda x: x != 0) & F.col(id_col).isNotNull(), F.lit(False))
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), value.alias("vector"), sound.alias("sound"))
    rows = rows.withColumns({"key": F.xxhash64("vector"), "check": F.hash("vector")})
    same = rows.where("sound").groupBy("key", "check")
    distinct = same.agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.any_value("vector").alias("vector"))
    distinct = written(distinct.withColumn("width", F.size("vector")), "distinct-vectors")
    blocks = _blocks(distinct, block_rows)
    todo = _near_blocks(blocks, np.sqrt(2 - 2 * cosine) + SLACK)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in each_row(batches):
            one, two = _tree(row["one"]), _tree(row["two"])
            a, b, linked = links(one, two, cosine)
            leaders = chains(linked)
            if same_block := row["one"]["block"] == row["two"]["block"]:
                linked[np.equal.outer(a, b)] = False
            sides = [(one, a, linked @ two.copies[b], leaders[0]), (two, b, one.copies[a] @ linked, leaders[1])]
            for tree, own, counts, leader in sides[: 1 if same_block else 2]:
                found = counts > 0
                columns = [tree.ids[own[found]], counts[found], one.ids[a[leader[found]]]]
                yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], names=["a", "n", "b"])

    whole = F.struct(*blocks.columns)
    one = blocks.select(F.col("block").alias("first"), whole.alias("one")).join(todo, "first")
    both = one.join(blocks.select(F.col("block").alias("second"), whole.alias("two")), "second").select("one", "two")
    found = written(both.mapInArrow(compare, "a long, n long, b long"), "vector-links")
    counts = found.groupBy(F.col("a").alias("first_id")).agg(F.sum("n").alias("n"))
    groups = connected_components(found.select("a", "b")).toDF("first_id", "component")
    keys = distinct.select("key", "check", F.col("id").alias("first_id"), "copies")
    keys = keys.join(counts, "first_id", "left").join(groups, "first_id", "left")
    joined = rows.drop("vector").join(keys, ["key", "check"], "left")
    links_of = F.when(F.col("sound"), F.coalesce("n", F.lit(0)) + F.col("copies") - 1).otherwise(0)
    component = F.when(F.col("sound"), F.coalesce("component", "first_id")).otherwise(F.col("id"))
    return joined.select(
        F.col("id").alias(id_col),
        links_of.cast("long").alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(F.col("id")).alias("kept"),
    )
