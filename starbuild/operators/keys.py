"""Dense surrogate keys without a single-partition sort.

A global ``row_number()`` pulls every row into one task. Instead the rows are
sorted into ranges, so that their partitioning has no say in the keys, each gets
``monotonically_increasing_id()`` (partition id in the upper bits, position in
the lower 33), the tagged rows are checkpointed so the ids never change on
recomputation, and a per-partition row count (one row per partition, so its
size is bounded by the partition count, not the data) turns them into
consecutive keys after the highest existing key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_POSITION_BITS = 33
_POSITION_MASK = (1 << _POSITION_BITS) - 1


def assign_surrogate_keys(df: DataFrame, key: str, after: int, order: list[str]) -> tuple[DataFrame, int]:
    """Number the rows of ``df`` ``after + 1 .. after + n`` by ``order`` in column ``key``.

    Returns the keyed rows (checkpointed, so stable) and the new highest key.
    Existing keys are never touched. ``order`` tells all rows apart, so the same
    rows get the same keys however they are partitioned.
    """
    spark: SparkSession = df.sparkSession
    tagged = df.sort(*order).withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    counts = (
        tagged.groupBy(F.shiftright("_mid", _POSITION_BITS).alias("_pid"))
        .agg(F.count(F.lit(1)).alias("_n"))
        .collect()
    )
    offsets = []
    running = after
    for row in sorted(counts, key=lambda r: r["_pid"]):
        offsets.append((int(row["_pid"]), running))
        running += int(row["_n"])
    cols = [c for c in df.columns]
    if not offsets:
        return tagged.select(F.lit(None).cast("long").alias(key), *cols).limit(0), after
    offset_df = spark.createDataFrame(offsets, "_pid long, _off long")
    keyed = tagged.join(
        F.broadcast(offset_df), F.shiftright(tagged["_mid"], _POSITION_BITS) == offset_df["_pid"]
    ).select(
        (F.col("_off") + F.col("_mid").bitwiseAND(F.lit(_POSITION_MASK)) + F.lit(1)).alias(key),
        *cols,
    )
    return keyed, running


# Up to this many new rows are numbered by one ordered window instead.
SMALL_KEY_BATCH = 1_000_000


def assign_keys_counted(df: DataFrame, key: str, after: int, count: int, order: list[str]) -> tuple[DataFrame, int]:
    """Like :func:`assign_surrogate_keys` for rows whose number is already known.

    The keys are the same too. When ``count`` is at most :data:`SMALL_KEY_BATCH` the rows are numbered by
    ``row_number`` over ``order`` (a total order of distinct rows, so the
    numbering is the same on every recomputation and needs no checkpoint);
    that window runs in one task, which the size bound keeps cheap. Larger
    sets use the distributed numbering.
    """
    if count > SMALL_KEY_BATCH:
        return assign_surrogate_keys(df, key, after, order)
    w = Window.orderBy(*[F.col(c).asc_nulls_first() for c in order])
    keyed = df.select((F.row_number().over(w) + F.lit(after)).cast("long").alias(key), *df.columns)
    return keyed, after + count


def max_key(df: DataFrame, key: str) -> int:
    """Highest value of ``key`` in ``df``, 0 when empty."""
    row = df.agg(F.max(key).alias("m")).first()
    return int(row["m"]) if row is not None and row["m"] is not None else 0
