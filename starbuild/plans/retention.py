"""Loading batches while only the newest states of the model take up storage."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starbuild.operators.conform import ConformanceError
from starbuild.operators.facts import RowIdConflict, union_all
from starbuild.plans import sales_model as sm
from starbuild.plans.rebuild import rebuild
from starbuild.plans.store import SnapshotStore
from starbuild.plans.warehouse import batch_dates, load_batch, table_counts
from starbuild.session import fresh_path

log = logging.getLogger(__name__)


def readable_sizes(spark: SparkSession, store: SnapshotStore, dates: list[dt.date]) -> DataFrame:
    """Table sizes after each load date whose state is still readable; the others have NULL sizes."""
    states = {snap.load_date: snap for snap in store.commits()}
    tables = spark.createDataFrame([(day, name) for day in dates for name in sm.TABLES], "load_date date, table_name string")
    kept = [table_counts(spark, states[day].tables, day) for day in dates if day in states]
    sizes = union_all(kept).select("load_date", "table_name", F.lit(True).alias("kept"), "total_rows", "current_rows")
    found = tables.join(sizes, ["load_date", "table_name"], "left")
    return found.select(
        "load_date", "table_name", F.coalesce("kept", F.lit(False)).alias("readable"), "total_rows", "current_rows"
    )


def load_keeping_newest(spark: SparkSession, feed: DataFrame, keep: int = 3) -> DataFrame:
    """Load every batch of ``feed``, then delete what the newest ``keep`` states don't need.

    The older batches are loaded in one go and leave one state; each of the newest
    ones leaves its own. One of these that breaks a column rule or holds two lines of
    one row id is logged and changes no table; what it wrote is deleted too. Returns :func:`readable_sizes` of the batches that loaded.
    """
    dates = batch_dates(feed)
    store = SnapshotStore(spark, fresh_path(spark, "retention"))
    single = dates[max(1, len(dates) - keep - 1) :]
    rebuild(spark, store, feed.where(F.col("load_date") <= F.lit(dates[-len(single) - 1])))
    for day in single:
        try:
            load_batch(spark, store, feed.where(F.col("load_date") == F.lit(day)), day, audits=False)
        except (ConformanceError, RowIdConflict) as error:
            log.warning("batch %s failed and was not published: %s", day, error)
    log.info("%d files and folders deleted", len(store.keep_newest(keep)))
    loaded = set(store.latest().dates)
    return readable_sizes(spark, store, [day for day in dates if day.isoformat() in loaded])
