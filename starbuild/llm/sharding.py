"""Shards of nearly equal size that never separate equal texts.

Documents fall into a fixed number of hash buckets by text, so all copies of a
text share a bucket. The buckets are the atomic groups of a minimax contiguous
partition: the smallest shard capacity is found by binary search, each candidate
is tested by greedy filling, and the sequence is cut where the greedy filling
stops. Only the bucket sizes, whose number is fixed, reach Spark's driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starbuild.llm.tables import written

BUCKETS = 1 << 16
CELLS = 1 << 10


def greedy_cuts(sizes: list[int], capacity: int) -> list[int]:
    """Start positions of the shards when each is filled up to ``capacity``."""
    starts, filled = [0], 0
    for at, size in enumerate(sizes):
        if filled + size > capacity and filled:
            starts.append(at)
            filled = 0
        filled += size
    return starts


def minimax_cuts(sizes: list[int], shards: int) -> list[int]:
    """Cuts of the sequence into at most ``shards`` runs whose largest sum is minimal."""
    low, high = max([*sizes, -(-sum(sizes) // shards)]), sum(sizes)
    while low < high:
        middle = (low + high) // 2
        if len(greedy_cuts(sizes, middle)) <= shards:
            high = middle
        else:
            low = middle + 1
    return greedy_cuts(sizes, low)


def spread(sizes: dict[int, int], shards: int) -> tuple[list[int], list[int]]:
    """The buckets larger than an even share, and the order of all others.

    An oversized bucket takes a shard of its own. Of the rest, the largest
    buckets each begin an even share, so that two of them rarely meet.
    """
    order = sorted(sizes, key=lambda b: (-sizes[b], b))
    alone, rest = [], sum(sizes.values())
    while order and sizes[order[0]] * (shards - len(alone)) > rest:
        rest -= sizes[order[0]]
        alone.append(order.pop(0))
    left = shards - len(alone)
    heads, others = order[:left], iter(sorted(order[left:]))
    sequence, filled = [], 0
    for share, head in enumerate(heads, 1):
        sequence.append(head)
        filled += sizes[head]
        while filled * left < rest * share and (bucket := next(others, None)) is not None:
            sequence.append(bucket)
            filled += sizes[bucket]
    return alone, [*sequence, *others]


def shard_of_bucket(sizes: dict[int, int], shards: int) -> dict[int, int]:
    alone, sequence = spread(sizes, shards)
    placed = {bucket: shard for shard, bucket in enumerate(alone)}
    if sequence:
        cuts = [*minimax_cuts([sizes[b] for b in sequence], shards - len(alone)), len(sequence)]
        for shard, (start, end) in enumerate(zip(cuts, cuts[1:]), len(alone)):
            placed.update(dict.fromkeys(sequence[start:end], shard))
    return placed


def _lookup(placed: dict[int, int]) -> Column:
    """The shard of a row's bucket, from one literal array."""
    shards = ",".join(str(placed.get(bucket, 0)) for bucket in range(BUCKETS))
    return F.split(F.lit(shards), ",")[F.col("bucket")].cast("int")


def shard_documents(docs: DataFrame, shards: int = 16, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The shard and the gapless slot of every document.

    Returns the identifier, ``size`` (UTF-8 bytes plus one), ``text_crc32``,
    ``shard`` and ``slot``. A null text counts as an empty one. Repeated rows
    get slots of their own, null identifiers come first, other columns are
    ignored, and an empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    sized = written(
        docs.select(
            F.col(id_col),
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
            F.pmod(F.xxhash64(text), F.lit(BUCKETS)).cast("int").alias("bucket"),
            F.pmod(F.xxhash64(F.col(id_col)), F.lit(CELLS)).cast("int").alias("cell"),
        ),
        "shard-sizes",
    )
    sizes = {r["bucket"]: r["total"] for r in sized.groupBy("bucket").agg(F.sum("size").alias("total")).collect()}
    by_bucket = sized.sparkSession.range(BUCKETS).select(F.col("id").cast("int").alias("bucket"))
    by_bucket = by_bucket.withColumn("shard", _lookup(shard_of_bucket(sizes, shards)))
    placed = sized.join(F.broadcast(by_bucket), "bucket")
    before = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        placed.groupBy("shard", "cell")
        .agg(F.count("*").alias("n"))
        .select("shard", "cell", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    )
    within = Window.partitionBy("shard", "cell").orderBy(F.col(id_col), "text_crc32")
    return (
        placed.withColumn("place", F.row_number().over(within))
        .join(F.broadcast(offsets), ["shard", "cell"])
        .select(id_col, "size", "text_crc32", "shard", (F.col("offset") + F.col("place") - 1).alias("slot"))
    )
