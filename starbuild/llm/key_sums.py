"""Corpus-wide sums for keys that many units of text hold.

A unit sends its sorted distinct keys and their counts in a few packed arrays, one
for each range of keys, so a frequent key costs one entry for each unit, however
often it occurs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

PACKED = "unit long, range int, keys binary, counts binary"


def key_ranges(spark: SparkSession) -> int:
    """How many ranges of keys to use: a power of two from the session's shuffle partitions on."""
    return 1 << max(4, int(spark.conf.get("spark.sql.shuffle.partitions", "200")) - 1).bit_length()


def pack(unit: int, keys: np.ndarray, counts: np.ndarray, ranges: int) -> pa.RecordBatch:
    """The rows of one unit; ``keys`` are distinct and sorted."""
    width = np.uint64(64 - (ranges.bit_length() - 1))
    cuts = np.append(np.searchsorted(keys, np.arange(ranges, dtype=np.uint64) << width), len(keys))
    counts = counts.astype(np.int64)
    rows = [(n, a, b) for n, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if b > a]
    columns = [
        pa.repeat(pa.scalar(unit, pa.int64()), len(rows)),
        pa.array([n for n, _, _ in rows], pa.int32()),
        pa.array([keys[a:b].tobytes() for _, a, b in rows], pa.binary()),
        pa.array([counts[a:b].tobytes() for _, a, b in rows], pa.binary()),
    ]
    return pa.record_batch(columns, names=["unit", "range", "keys", "counts"])


def unpack(column: pa.ChunkedArray | pa.Array, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def total(group: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct keys of a range, their sums, and each entry's place among them."""
    keys, place = np.unique(unpack(group["keys"], np.uint64), return_inverse=True)
    sums = np.bincount(place, unpack(group["counts"], np.int64), len(keys)).astype(np.int64)
    return keys, sums, place


def each_row(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for at in range(len(batch)):
            yield batch.slice(at, 1).to_pylist()[0]
