"""Applying batches onto stored snapshots: incremental load, replay, rollback, resume.

These jobs start from a model built from the earlier batches and stored in a
snapshot store, then apply one batch with the per-batch loader
(:func:`starbuild.plans.warehouse.load_batch`), which writes new table folders
beside the old ones and publishes them only when the whole batch succeeded.
"""

from __future__ import annotations

import datetime as dt
import logging
from concurrent.futures import Future, ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starbuild.operators.facts import FACT_COLUMNS, union_all
from starbuild.plans import sales_model as sm
from starbuild.plans.conflicts import MemberConflict, conflicting_members
from starbuild.plans.rebuild import BatchFailed, rebuild
from starbuild.plans.store import AlreadyPublished, Snapshot, SnapshotStore
from starbuild.plans.warehouse import StopRequested, batch_dates, load_batch, table_counts
from starbuild.plans.model import read_feed
from starbuild.session import fresh_path

log = logging.getLogger(__name__)


def sizes(spark: SparkSession, snap: Snapshot) -> DataFrame:
    """table_name, total_rows, current_rows of a snapshot (fact: current = total)."""
    return table_counts(spark, snap.tables, snap.load_date).drop("load_date")


def _store_before_last(spark: SparkSession, feed: DataFrame, name: str) -> tuple[SnapshotStore, list[dt.date]]:
    """A fresh store holding the model of every batch but the last."""
    dates = batch_dates(feed)
    store = SnapshotStore(spark, fresh_path(spark, name))
    if len(dates) > 1:
        rebuild(spark, store, feed.where(F.col("load_date") < F.lit(dates[-1])))
    return store, dates


def load_last_batch_onto_snapshot(spark: SparkSession, feed: DataFrame) -> DataFrame:
    """Build all batches but the last, store them, then apply only the last batch.

    The stored snapshot is read, never overwritten; the result sizes equal a
    full rebuild's after the last batch.
    """
    store, dates = _store_before_last(spark, feed, "incremental")
    last = dates[-1]
    snap = load_batch(spark, store, feed.where(F.col("load_date") == F.lit(last)), last, audits=False)
    return sizes(spark, snap)


def failed_batch_rollback(spark: SparkSession, feed: DataFrame) -> DataFrame:
    """Apply the last batch onto the stored earlier batches; report what stays readable.

    Returns the table sizes of the store's latest published snapshot after the
    attempt: when the batch fails they are those after the previous batch. The
    failing batch and its error are logged.
    """
    store, dates = _store_before_last(spark, feed, "rollback")
    last = dates[-1]
    error = None
    try:
        load_batch(spark, store, feed.where(F.col("load_date") == F.lit(last)), last, audits=False)
    except Exception as exc:  # the failure is the reported outcome
        error = f"{type(exc).__name__}: {str(exc).splitlines()[0][:300]}"
    if error:
        log.warning("batch %s failed and was not published: %s", last, error)
    return sizes(spark, store.latest())


def refused_members(spark: SparkSession, feed: DataFrame) -> DataFrame:
    """Load the batches up to the first with two variants of a dimension key; return that batch's conflicting keys.

    Tables stay as after the batch before. Without a conflict all batches load and
    no key is returned.
    """
    store = SnapshotStore(spark, fresh_path(spark, "strict"))
    conflicts = conflicting_members(feed)
    try:
        rebuild(spark, store, feed, refuse_variants=True)
    except BatchFailed as failure:
        if not isinstance(failure.__cause__, MemberConflict):
            raise
        log.warning("%s", failure)
        return conflicts.where(F.col("load_date") == F.lit(failure.load_date))
    return conflicts.where(F.lit(False))


def replay_batch(spark: SparkSession, feed: DataFrame) -> DataFrame:
    """Load every batch, then apply the last batch again one day later; compare each table."""
    dates = batch_dates(feed)
    store = SnapshotStore(spark, fresh_path(spark, "replay"))
    before = rebuild(spark, store, feed)
    last = dates[-1]
    after = load_batch(
        spark, store, feed.where(F.col("load_date") == F.lit(last)), last + dt.timedelta(days=1), audits=False
    )
    frames = []
    for name in sm.TABLES:
        b = spark.read.parquet(before.tables[name])
        a = spark.read.parquet(after.tables[name])
        # Both versions of the table, tagged and grouped by key: one shuffle per table.
        if name == sm.FACT_TABLE:
            key = "row_id"
            value = F.struct(*[c for c in FACT_COLUMNS if c != "row_id"])
            live = F.lit(True)
        else:
            key = sm.DIMENSION_BY_NAME[name].key
            value = F.lit(None).cast("string")
            live = F.col("is_current")
        u = b.select(key, F.lit(True).alias("_b"), live.alias("_cur"), value.alias("_v")).unionByName(
            a.select(key, F.lit(False).alias("_b"), live.alias("_cur"), value.alias("_v"))
        )
        per_key = u.groupBy(key).agg(
            F.count_if("_b").alias("nb"),
            F.count_if(~F.col("_b")).alias("na"),
            F.max(F.when(F.col("_b") & F.col("_cur"), 1)).alias("was_cur"),
            F.max(F.when(~F.col("_b") & ~F.col("_cur"), 1)).alias("now_closed"),
            F.max_by("_v", "_b").alias("vb"),
            F.min_by("_v", "_b").alias("va"),
        )
        frames.append(
            per_key.agg(
                F.sum("nb").cast("long").alias("rows_before"),
                F.sum("na").cast("long").alias("rows_after"),
                F.count_if((F.col("was_cur") == 1) & (F.col("now_closed") == 1)).alias("versions_closed"),
                F.count_if((F.col("nb") > 0) & (F.col("na") > 0) & ~F.col("vb").eqNullSafe(F.col("va"))).alias(
                    "rows_changed"
                ),
            ).select(F.lit(name).alias("table_name"), "rows_before", "rows_after", "versions_closed", "rows_changed")
        )
    return union_all(frames)


def stop_and_resume(spark: SparkSession, feed: DataFrame, stop_after: str = "product", resume_from: str = "customer") -> DataFrame:
    """Stop the last batch after ``stop_after``, resume it from ``resume_from``; report sizes.

    Steps finished before the stop are read back from their step records and
    not repeated; the stopped attempt publishes nothing until it is resumed.
    """
    store, dates = _store_before_last(spark, feed, "resume")
    last = dates[-1]
    batch = feed.where(F.col("load_date") == F.lit(last))
    try:
        load_batch(spark, store, batch, last, stop_after=stop_after, audits=False)
        raise RuntimeError("the load was expected to stop")
    except StopRequested:
        log.info("batch %s stopped after step %s", last, stop_after)
    snap = load_batch(spark, store, batch, last, from_step=resume_from, audits=False)
    return sizes(spark, snap)


class _SecondToPublish(SnapshotStore):
    """A store whose writer publishes only after another one has."""

    def __init__(self, spark: SparkSession, root: str, first: Future):
        super().__init__(spark, root)
        self.first = first

    def publish(self, snap: Snapshot) -> None:
        self.first.result()
        super().publish(snap)


def load_two_at_once(spark: SparkSession, feed: DataFrame) -> DataFrame:
    """Load the last two batches at the same time from the same tables, and the refused one again.

    One row for each attempt to publish: ``attempt``, ``load_date``, ``published``, and
    rows and revenue of the newest fact table after it.
    """
    dates = batch_dates(feed)
    store = SnapshotStore(spark, fresh_path(spark, "two-loads"))
    base = rebuild(spark, store, feed.where(F.col("load_date") < F.lit(dates[-2])))
    batches = {day: feed.where(F.col("load_date") == F.lit(day)) for day in dates[-2:]}
    states = []

    def state(day: dt.date, published: bool) -> None:
        fact = spark.read.parquet(store.latest().tables[sm.FACT_TABLE])
        row = F.lit(len(states) + 1).alias("attempt"), F.lit(day).alias("load_date"), F.lit(published).alias("published")
        states.append(fact.agg(F.count(F.lit(1)).alias("fact_rows"), F.sum("revenue").alias("revenue")).select(*row, "*"))

    first, second = batches
    with ThreadPoolExecutor(max_workers=2) as writers:

        def load(day: dt.date, own: SnapshotStore) -> Snapshot:
            return load_batch(spark, own, batches[day], day, base=base, audits=False)

        winner = writers.submit(load, first, store)
        loser = writers.submit(load, second, _SecondToPublish(spark, store.root, winner))
        winner.result()
        state(first, True)
        refusal = loser.exception()
    if not isinstance(refusal, AlreadyPublished):
        raise RuntimeError(f"the outdated load of {second} was not refused") from refusal
    log.warning("%s", refusal)
    state(second, False)
    load_batch(spark, store, batches[second], second, audits=False)
    state(second, True)
    return union_all(states)


def concurrent_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """What two loads of a folder's newest batches publish when they start from the same tables."""
    return load_two_at_once(spark, read_feed(spark, data_dir))


def incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sizes after applying only the newest batch of a folder's feed onto the stored earlier ones."""
    return load_last_batch_onto_snapshot(spark, read_feed(spark, data_dir))


def replay_last_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table, what re-applying the newest batch one day later changes."""
    return replay_batch(spark, read_feed(spark, data_dir))


def resumed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sizes after the newest batch is stopped after the product step and resumed at customer."""
    return stop_and_resume(spark, read_feed(spark, data_dir))
