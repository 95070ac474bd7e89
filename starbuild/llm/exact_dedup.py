"""Exact duplicates by sorting content.

Sampled splitters range-partition the texts, each partition is sorted, and every
text is compared in full with its neighbour. The range key ends with the
identifier, so a text that fills a large part of the corpus spreads over many
partitions; runs of equal texts that touch a partition's edge are joined
afterwards, at most two for each partition.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starbuild.llm.tables import written

RUNS = "id long, keep_id long, group_size long, first boolean, text_sha256 string, part int, edge boolean"


def _label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of sorted (id, body) with the keeper, size and digest of their run."""
    part = TaskContext.get().partitionId()
    ids: list[pa.Array] = []
    body, runs = None, 0

    def run(last: bool) -> pa.RecordBatch:
        own = pa.concat_arrays(ids)
        n = len(own)
        columns = [
            own,
            pa.repeat(own[0], n),
            pa.repeat(pa.scalar(n, pa.int64()), n),
            pa.array(np.arange(n) == 0),
            pa.repeat(pa.scalar(hashlib.sha256(body.as_buffer()).hexdigest()), n),
            pa.repeat(pa.scalar(part, pa.int32()), n),
            pa.repeat(pa.scalar(last or runs == 0), n),
        ]
        return pa.record_batch(columns, names=[f.split()[0] for f in RUNS.split(", ")])

    for batch in batches:
        texts = batch["body"].cast(pa.binary())
        if not len(texts):
            continue
        starts = np.flatnonzero(np.append(True, pc.not_equal(texts[1:], texts[:-1]).to_numpy(zero_copy_only=False)))
        out = []
        for start, end in zip(starts, np.append(starts[1:], len(texts))):
            if body is None or not texts[start].equals(body):
                if body is not None:
                    out.append(run(False))
                    runs += 1
                ids, body = [], texts[start]
            ids.append(batch["id"].slice(start, end - start))
        body = pa.scalar(body.as_py(), pa.binary())
        if out:
            yield pa.Table.from_batches(out).combine_chunks().to_batches()[0]
    if body is not None:
        yield run(True)


def find_exact_duplicates(
    docs: DataFrame,
    keep: str = "smallest",
    normalise: Callable[[Column], Column] | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per document with the document that stands for its group.

    Returns ``id_col``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``
    (of the normalised text). ``keep`` chooses the ``smallest`` or ``largest``
    identifier of a group. A null text counts as empty. Of rows that repeat an
    identifier within a group, one is kept. A null identifier is kept only if its
    group has no other. Other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    body = normalise(text) if normalise else text
    first = F.col("id").asc_nulls_last() if keep == "smallest" else F.col("id").desc_nulls_last()
    rows = docs.select(F.col(id_col).cast("long").alias("id"), body.alias("body"))
    order = [F.substring("body", 1, 32), F.xxhash64("body")]
    ordered = rows.repartitionByRange(*order, first).sortWithinPartitions(*order, "body", first)
    runs = written(ordered.mapInArrow(_label, RUNS), "text-runs")
    best = F.min if keep == "smallest" else F.max
    edges = (
        runs.where("edge and first")
        .groupBy("text_sha256")
        .agg(best("keep_id").alias("best_id"), F.sum("group_size").alias("total"), F.min("part").alias("first_part"))
    )
    joined = runs.join(F.broadcast(edges), "text_sha256", "left")
    return joined.select(
        F.col("id").alias(id_col),
        F.coalesce("best_id", "keep_id").alias("keep_id"),
        F.coalesce("total", "group_size").alias("group_size"),
        (F.col("first") & (F.col("part") == F.coalesce("first_part", "part"))).alias("kept"),
        "text_sha256",
    )
