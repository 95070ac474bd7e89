"""Whitening of embeddings with the covariance of distinct vectors, weighted by their copies.

Entries become whole numbers first, so equal vectors can be grouped, and sums and
deviations are exact. Each distinct vector is centred, multiplied and whitened once,
however many rows hold it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starbuild.llm.tables import written

#: Entries are counted in steps of a 64th, from an offset that keeps them positive.
STEPS = 64
OFFSET = 1_000_000
#: A vector with this share of all rows or more is joined by broadcast; there are at most as many of them.
HOT_VECTORS = 1_000


def matrix(column: pa.Array) -> np.ndarray:
    """Lists of equal length as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def summed(frame: DataFrame, part: Callable[[pa.RecordBatch], np.ndarray], kind: str) -> np.ndarray:
    """The sum of the matrices that ``part`` makes of each batch; tasks send one matrix each, never rows."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(part(batch) for batch in batches if len(batch))
        if isinstance(total, np.ndarray):
            yield pa.record_batch([pa.array(range(len(total)), pa.int32()), pa.array(list(total))], names=["i", "entries"])

    cells = frame.mapInArrow(add, f"i int, entries array<{kind}>").select("i", F.posexplode("entries").alias("j", "entry"))
    found = cells.groupBy("i", "j").agg(F.sum("entry").alias("entry")).toArrow()
    i, j, entry = (found[name].to_numpy() for name in ("i", "j", "entry"))
    out = np.zeros((i.max() + 1, j.max() + 1), entry.dtype)
    out[i, j] = entry
    return out


def covariance(frame: DataFrame, n: int, centred: Callable[[pa.RecordBatch], np.ndarray]) -> np.ndarray:
    """The covariance, with divisor ``n``, of vectors that ``centred`` returns, each counted ``weight`` times."""

    def part(batch: pa.RecordBatch) -> np.ndarray:
        rows = centred(batch)
        return (rows * batch["weight"].to_numpy()[:, None]).T @ rows

    return summed(frame, part, "double") / n


def squares(deviations: np.ndarray) -> pa.Array:
    """The exact sum of squares of each row."""
    if len(deviations) and float(np.abs(deviations).max()) ** 2 * deviations.shape[1] >= 2.0**62:
        deviations = deviations.astype(object)
    sums = (deviations * deviations).sum(axis=1)
    if sums.dtype == object:
        return pa.array([str(s) for s in sums], pa.string())
    return pa.array(sums).cast(pa.string())


def finite(vector: Column) -> Column:
    """Whether a vector has entries and all are finite numbers."""
    good = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return vector.isNotNull() & (F.size(vector) > 0) & good


def whiten_vectors(
    vectors: DataFrame, components: int = 32, by_rows: bool = True, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """Each vector on the leading principal components, scaled to unit variance.

    Vectors that are null or empty, or hold a null or an entry that is not finite, are
    left out. An entry c of the others counts as x = floor(64 c) + 1000000. The
    covariance is that of all rows, or with ``by_rows`` off of the distinct vectors.

    Returns a row for each vector and component: ``id_col``, ``component`` (from 1, by
    falling variance), ``n`` (vectors in the covariance), ``deviation`` (exact sum of
    (n x - sum of x)^2 over the dimensions, decimal), ``whitened``, ``explained`` (share
    of the whole variance) and ``identity_error`` (how far the covariance of the
    whitened vectors is from the identity at most). Directions without variance have
    no component, so vectors that are all equal, and an empty table, give no rows.
    Repeated rows and null identifiers stay. Other columns are ignored. Raises
    ValueError for vectors of different lengths, or entries too far apart for exact sums.
    """
    rows = vectors.select(vectors[id_col].alias("id"), vectors[vector_col].alias("vector")).where(finite(F.col("vector")))
    x = F.transform("vector", lambda c: F.floor(c.cast("double") * STEPS) + OFFSET)
    rows = written(rows.select("id", x.alias("x")), "whitening-rows")
    distinct = rows.groupBy("x").agg(F.count(F.lit(1)).alias("copies"))
    distinct = written(distinct.withColumn("weight", F.col("copies") if by_rows else F.lit(1).cast("long")), "whitening-distinct")
    size = F.size("x")
    facts = distinct.agg(
        F.sum("copies"), F.sum("weight"), F.min(size), F.max(size), F.min(F.array_min("x")), F.max(F.array_max("x"))
    ).first()
    total, n, shortest, longest, low, high = facts
    kind = rows.schema["id"].dataType.simpleString()
    schema = (
        f"id {kind}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    )
    nothing = vectors.sparkSession.createDataFrame([], schema).withColumnRenamed("id", id_col)
    if not n:
        return nothing
    if shortest != longest:
        raise ValueError(f"the vectors have from {shortest} to {longest} entries")
    if max(abs(low), abs(high), high - low) * n >= 1 << 62:
        raise ValueError("the entries lie too far apart for exact sums")

    sums = summed(distinct, lambda batch: (batch["weight"].to_numpy() @ matrix(batch["x"]))[None], "long")[0]

    def deviations(batch: pa.RecordBatch) -> np.ndarray:
        return n * matrix(batch["x"]) - sums

    variances, directions = np.linalg.eigh(covariance(distinct, n, lambda batch: deviations(batch) / n))
    order = np.argsort(-variances)[:components]
    order = order[variances[order] > variances.max() * len(sums) * np.finfo(float).eps]
    if not len(order) or variances.max() <= 0:
        return nothing
    projection = directions[:, order] / np.sqrt(variances[order])
    explained = variances[order] / variances.sum()

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                own = deviations(batch)
                found = pa.FixedSizeListArray.from_arrays(pa.array((own / n @ projection).ravel()), len(order))
                columns = [batch["x"], batch["copies"], batch["weight"], squares(own), found.cast(pa.list_(pa.float64()))]
                yield pa.record_batch(columns, names=["x", "copies", "weight", "deviation", "whitened"])

    done = distinct.mapInArrow(whiten, "x array<long>, copies long, weight long, deviation string, whitened array<double>")
    done = written(done, "whitening-done")
    mean = summed(done, lambda batch: (batch["weight"].to_numpy() @ matrix(batch["whitened"]))[None], "double")[0] / n
    identity = covariance(done, n, lambda batch: matrix(batch["whitened"]) - mean)
    error = float(np.abs(identity - np.eye(len(order))).max())

    values = ["x", "deviation", "whitened"]
    hot = F.col("copies") * HOT_VECTORS >= total
    common = F.broadcast(done.where(hot).select(values))
    rare = rows.join(common.select("x"), "x", "left_anti").join(done.where(~hot).select(values), "x")
    joined = rows.join(common, "x").unionByName(rare)
    return joined.select("id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        F.col("id").alias(id_col),
        (F.col("at") + 1).alias("component"),
        F.lit(n).cast("long").alias("n"),
        F.col("deviation").cast("decimal(38,0)").alias("deviation"),
        "whitened",
        F.element_at(F.array(*map(F.lit, explained.tolist())), F.col("at") + 1).alias("explained"),
        F.lit(error).alias("identity_error"),
    )
