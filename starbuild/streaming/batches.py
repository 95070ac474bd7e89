"""Applying feed batches as they arrive on a stream, each load date exactly once.

Each micro-batch holds whole load dates, newer than those before. The store notes
which micro-batch brought a date, so re-running one after a restart skips the
dates it has published. Rows that can no longer be applied in order, of an older
date or of one that an earlier micro-batch brought, stop the stream with an error
before anything of their micro-batch is applied. When the store is still empty,
the arriving dates are built together with the one-pass rebuild (equal to
applying them one by one).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starbuild.plans.rebuild import rebuild
from starbuild.plans.store import SnapshotStore
from starbuild.plans.warehouse import load_batch
from starbuild.session import path_exists, read_text, write_text


class LateRowsError(RuntimeError):
    """Rows arrived for a load date that can no longer be applied in order."""


def claim_dates(spark: SparkSession, store: SnapshotStore, dates: list[dt.date], batch_id: int) -> None:
    """Note that this micro-batch brings the dates; raises if one is late or came with another micro-batch."""
    latest, new = store.latest().load_date, []
    for day in dates:
        note = f"{store.root}/stream-dates/{day.isoformat()}"
        if not path_exists(spark, note):
            if latest is not None and day <= latest:
                raise LateRowsError(f"rows of load date {day} arrived after {latest} was published")
            new.append(note)
        elif int(read_text(spark, note)) != batch_id:
            raise LateRowsError(f"further rows of load date {day} arrived in a later micro-batch")
    for note in new:
        write_text(spark, note, str(batch_id))


def apply_micro_batch(spark: SparkSession, store: SnapshotStore, batch: DataFrame, batch_id: int) -> None:
    feed = batch.persist()
    try:
        dates = [r["load_date"] for r in feed.select("load_date").distinct().orderBy("load_date").collect()]
        claim_dates(spark, store, dates, batch_id)
        latest = store.latest()
        todo = [d for d in dates if latest.load_date is None or d > latest.load_date]
        if not todo:
            return
        if latest.seq == 0 and len(todo) > 1:
            rebuild(spark, store, feed.where(F.col("load_date").isin(todo)))
            return
        for d in todo:
            load_batch(spark, store, feed.where(F.col("load_date") == F.lit(d)), d, audits=False)
    finally:
        feed.unpersist()


def start_batch_stream(
    spark: SparkSession, source_dir: str, schema, store_root: str, checkpoint_dir: str
) -> StreamingQuery:
    """Stream the feed folder (parquet, partitioned by ``load_date``) into the store."""
    store = SnapshotStore(spark, store_root)
    stream = spark.readStream.schema(schema).parquet(source_dir)
    return (
        stream.writeStream.foreachBatch(lambda df, bid: apply_micro_batch(spark, store, df, bid))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
