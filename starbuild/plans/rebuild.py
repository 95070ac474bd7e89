"""Building the whole model from every batch of a feed in one pass per table.

The result equals loading the batches one by one in load-date order
(:func:`starbuild.plans.warehouse.load_all`), up to the values of surrogate
keys, but costs a fixed number of Spark jobs instead of dozens per batch, and
each table is written once. The members of all dimensions and batches are staged in
one pass over the landed rows, each dimension's history comes from
:mod:`starbuild.operators.history`, and the sales lines of all batches are
resolved against the versions current at their batch, collapsed, checked and
reduced to the latest line per row id.

Failures keep the batch semantics: if a batch breaks a column rule, holds an
unreadable value or a conflicting row id, the batches before it are built and
published, and the error is raised for that batch.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starbuild.operators import facts as fx
from starbuild.operators.calendar import calendar
from starbuild.operators.conform import ConformanceError
from starbuild.operators.history import keyed_history, resolve_parent_as_of
from starbuild.functions.typing import try_double, try_rounded_long, try_us_date
from starbuild.operators.staging import DATE_COLUMNS, FEED_COLUMNS, MEASURE_COLUMNS, stage_sales
from starbuild.plans import sales_model as model
from starbuild.plans.conflicts import MemberConflict, first_conflict
from starbuild.plans.fact_table import RESOLVED, RESOLVED_SCHEMA, write_by_date, write_table
from starbuild.plans.landed import Parts, land, landed_rows, staged_members
from starbuild.plans.store import Snapshot, SnapshotStore, read_folders
from starbuild.plans.warehouse import NoInputError


T = TypeVar("T")


class BatchFailed(RuntimeError):
    """A batch could not be loaded; the batches before it were published."""

    def __init__(self, load_date: dt.date, reason: str, published: Snapshot | None):
        super().__init__(f"batch {load_date} failed: {reason}")
        self.load_date = load_date
        self.reason = reason
        self.published = published


def batch_rule_checks(feed: DataFrame) -> DataFrame:
    """Per load date, the number of feed rows breaking each column rule or holding an unreadable value.

    A batch breaks a rule exactly when one of its rows does (members are the
    distinct trimmed values of rows whose guard is set), so one grouped pass
    over the feed answers it without staging distinct members.
    """
    checks = []
    for spec in model.DIMENSIONS:
        guard = F.col(spec.guard).isNotNull()
        src = dict(spec.members)
        for col, limit in spec.max_length.items():
            checks.append((f"{spec.name}.{col} max_length", guard & (F.length(F.trim(src[col])) > limit)))
        for col in spec.not_null:
            checks.append((f"{spec.name}.{col} not_null", guard & F.col(src[col]).isNull()))
    line = F.col("row_id").isNotNull()
    for col, limit in model.FACT_MAX_LENGTH.items():
        checks.append((f"{model.FACT_TABLE}.{col} max_length", line & (F.length(F.trim(col)) > limit)))
    for col in model.FACT_NOT_NULL:
        checks.append((f"{model.FACT_TABLE}.{col} not_null", line & F.col(col).isNull()))
    for col in DATE_COLUMNS:
        checks.append((f"unreadable {col}", line & F.col(col).isNotNull() & try_us_date(col).isNull()))
    for col in MEASURE_COLUMNS:
        typed = try_rounded_long if col == "quantity" else try_double
        checks.append((f"unreadable {col}", line & F.col(col).isNotNull() & typed(col).isNull()))
    return feed.groupBy("load_date").agg(*[F.count_if(c).alias(name) for name, c in checks])


def check_batches(feed: DataFrame) -> tuple[list[dt.date], tuple[dt.date, str] | None]:
    """The feed's load dates, ascending, and the earliest batch breaking a rule (with what it breaks).

    One grouped pass; one row per batch reaches the driver.
    """
    counts = batch_rule_checks(feed)
    names = [c for c in counts.columns if c != "load_date"]
    rows = sorted(counts.collect(), key=lambda r: r["load_date"])
    for r in rows:
        broken = [f"{n}: {r[n]}" for n in names if r[n]]
        if broken:
            return [x["load_date"] for x in rows], (r["load_date"], ", ".join(broken))
    return [x["load_date"] for x in rows], None


def first_invalid_batch(feed: DataFrame) -> tuple[dt.date, str] | None:
    """Earliest batch breaking a column rule or holding an unreadable value, with what it breaks."""
    return check_batches(feed)[1]


def dependency_levels() -> list[list[str]]:
    """Dimensions grouped so that every parent is in an earlier group than its children."""
    level: dict[str, int] = {}
    for spec in model.DIMENSIONS:
        level[spec.name] = level[spec.parent.dimension] + 1 if spec.parent else 0
    return [[n for n, lv in level.items() if lv == i] for i in range(max(level.values()) + 1)]


def each_level(build: Callable[[str], T], steps: list[list[str]] | None = None) -> Iterator[tuple[str, T]]:
    """``build`` for every dimension, parents first.

    Dimensions of one dependency level do not read each other, so their jobs
    are submitted together from a small thread pool and share the cluster.
    """
    for names in steps or dependency_levels():
        with ThreadPoolExecutor(max_workers=len(names)) as pool:
            yield from zip(names, list(pool.map(build, names)))


def build_histories(spark: SparkSession, parts: Parts, write: Callable[[str, DataFrame], str]) -> tuple[dict[str, str], dict[str, int]]:
    """All ten dimension histories from the staged members; each written, then read back."""
    paths: dict[str, str] = {}
    keys: dict[str, int] = {}

    def build(name: str) -> tuple[str, int]:
        spec = model.DIMENSION_BY_NAME[name]
        staged = staged_members(spark, parts, spec)
        pspec = model.parent_spec(spec)
        if pspec:
            staged = resolve_parent_as_of(staged, spec, spark.read.parquet(paths[pspec.name]), pspec)
        table, top = keyed_history(staged, spec)
        return write(name, table), top

    for name, (path, top) in each_level(build):
        paths[name], keys[name] = path, top
    return paths, keys


def resolved_lines(spark: SparkSession, typed: DataFrame, paths: dict[str, str], keys: dict[str, int]) -> DataFrame:
    """Every batch's sales lines with the keys current at their batch (before collapsing).

    ``keys`` holds the highest key of each dimension, which is its number of versions.
    """
    histories = {n: fx.for_lookup(spark.read.parquet(paths[n]), keys[n]) for n in ("customer", "product", "city", "ship_mode")}
    return fx.resolve_fact_keys_as_of(typed, histories, (model.CALENDAR_START, model.CALENDAR_END))


def rebuild(
    spark: SparkSession,
    store: SnapshotStore,
    feed: DataFrame,
    audit: Callable[[Snapshot], DataFrame] | None = None,
    refuse_variants: bool = False,
) -> Snapshot:
    """Build every batch of ``feed`` into a new snapshot of ``store`` and publish it.

    ``audit`` derives a table from the finished tables; it is written before the
    snapshot is published and belongs to it as ``audits["log"]``. When a batch
    fails, the earlier ones are published with theirs. ``refuse_variants`` fails a
    batch that holds two variants of one dimension key.
    """
    prev = store.latest()
    feed = feed.select("load_date", *FEED_COLUMNS)
    dates, failure = check_batches(feed)
    if not dates:
        raise NoInputError("the feed has no rows")
    conflict = first_conflict(feed) if refuse_variants else None
    if conflict is not None and (failure is None or conflict[0] <= failure[0]):
        return _publish_before(spark, store, feed, *conflict, MemberConflict, audit)
    if failure is not None:
        return _publish_before(spark, store, feed, failure[0], failure[1], ConformanceError, audit)

    attempt = store.new_attempt(dates[-1])
    parts = land(attempt, feed)
    # Every value is known to be readable, so typed lines are derived on the fly.
    typed = stage_sales(landed_rows(spark, parts), keep=["load_date"])
    paths, keys = build_histories(spark, parts, attempt.write)
    paths[model.CALENDAR_TABLE] = attempt.write(
        model.CALENDAR_TABLE, calendar(spark, model.CALENDAR_START, model.CALENDAR_END).coalesce(1)
    )

    # One shuffle by row id serves collapsing, the conflict check and the latest line per
    # row id. Lines are written with the date of the next line of their row id: on the same
    # date the two conflict, and the line without a next one belongs in the fact table.
    collapsed = fx.collapse(resolved_lines(spark, typed, paths, keys).repartition("row_id"))
    following = F.lead("load_date").over(Window.partitionBy("row_id").orderBy("load_date"))
    parts[RESOLVED] = write_by_date(attempt, collapsed.withColumn("next_date", following), dealt=False)
    written = read_folders(spark, parts[RESOLVED].values(), f"{RESOLVED_SCHEMA}, next_date date")
    conflict = written.where("next_date = load_date").agg(F.min("load_date").alias("d")).first()
    if conflict["d"] is not None:
        return _publish_before(
            spark, store, feed, conflict["d"], "row id with different resolved lines", fx.RowIdConflict, audit
        )
    latest = written.where("next_date IS NULL").select(fx.FACT_COLUMNS)
    paths[model.FACT_TABLE], fact_parts = write_table(spark, attempt, latest)
    snap = Snapshot(seq=prev.seq + 1, load_date=dates[-1], tables=paths, max_keys=keys, parts=parts | fact_parts)
    snap.dates = [day.isoformat() for day in dates]
    if audit is not None:
        snap.audits["log"] = [attempt.write("audit_log", audit(snap))]
    store.publish(snap)
    return snap


def _publish_before(spark, store, feed, bad_date, reason, error_type, audit):
    earlier = feed.where(F.col("load_date") < F.lit(bad_date))
    published = rebuild(spark, store, earlier, audit) if not earlier.isEmpty() else None
    err = BatchFailed(bad_date, reason, published)
    raise err from error_type(reason)
