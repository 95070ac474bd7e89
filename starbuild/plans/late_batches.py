"""Batches that were missed: folding them into the stored tables as if they had come in time.

The history of a dimension key depends only on the batches that staged it and on its
parent's history. So only keys that a late batch stages, or whose parent's history
changed, are worked out anew from the stored members, and their versions take the place
of the old ones; all other versions stay as they are, with their surrogate keys. Sales
lines are resolved again only if their batch was late or if a value they look up has
another history now, and the fact table takes up the rows of these lines alone.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starbuild.operators import facts as fx
from starbuild.operators.conform import ConformanceError
from starbuild.operators.history import history_versions, resolve_parent_as_of
from starbuild.operators.keys import assign_surrogate_keys
from starbuild.operators.specs import VALIDITY_COLUMNS, DimensionSpec
from starbuild.operators.staging import FEED_COLUMNS, stage_sales
from starbuild.plans import sales_model as model
from starbuild.plans.fact_table import RESOLVED, RESOLVED_SCHEMA, replace_rows, write_by_date
from starbuild.plans.landed import Parts, joined, land, landed_rows, staged_members
from starbuild.plans.rebuild import check_batches, each_level
from starbuild.plans.store import Attempt, Snapshot, SnapshotStore, read_folders
from starbuild.plans.warehouse import LateBatchError, NoInputError


@dataclass
class Repaired:
    """A dimension after the repair: its table, its highest key, and the natural keys whose history changed."""

    path: str
    top: int
    changed: DataFrame


def _same(left: DataFrame, right: DataFrame, columns: dict[str, str]) -> Column:
    """Equality on all columns, where null equals null."""
    return reduce(lambda a, b: a & b, [left[a].eqNullSafe(right[b]) for a, b in columns.items()])


def _repair(
    spark: SparkSession, attempt: Attempt, prev: Snapshot, stored: Parts, late: Parts, spec: DimensionSpec, done: dict[str, Repaired]
) -> Repaired:
    name, key = spec.natural_key, spec.key
    everything = staged_members(spark, joined(stored, late), spec)
    touched = staged_members(spark, late, spec).select(F.col(name).alias("_touched"))
    parent = model.parent_spec(spec)
    if parent:
        moved = done[parent.name].changed.withColumnRenamed("changed", spec.parent.name_column)
        touched = touched.union(everything.join(moved, spec.parent.name_column, "left_semi").select(name))
    touched = spark.read.parquet(attempt.write("touched", touched.distinct()))

    mine = everything.join(touched, everything[name].eqNullSafe(touched["_touched"]), "left_semi")
    if parent:
        mine = resolve_parent_as_of(mine, spec, spark.read.parquet(done[parent.name].path), parent)
    table = spark.read.schema(spec.schema).parquet(prev.tables[spec.name])
    old = table.join(touched, table[name].eqNullSafe(touched["_touched"]), "left_semi")
    # a version that was there before keeps its key; one of a dimension without history may start earlier now
    known = [*spec.value_columns, *([] if spec.insert_only else ["eff_start_date"])]
    old_keys = old.select(key, *[F.col(c).alias(f"_{c}") for c in known])
    versions = history_versions(mine, spec)
    versions = versions.join(old_keys, _same(versions, old_keys, {c: f"_{c}" for c in known}), "left").select(spec.columns)
    versions = spark.read.schema(spec.schema).parquet(attempt.write("versions", versions))

    both = old.select(spec.columns).withColumn("_n", F.lit(1)).union(versions.withColumn("_n", F.lit(-1)))
    changed = both.groupBy(spec.columns).agg(F.sum("_n").alias("_n")).where("_n != 0").select(F.col(name).alias("changed"))
    changed = spark.read.parquet(attempt.write("changed", changed.distinct()))
    if changed.isEmpty():
        return Repaired(prev.tables[spec.name], prev.max_keys.get(spec.name, 0), changed)
    new = versions.where(F.col(key).isNull()).drop(key)
    order = [*spec.value_columns, *VALIDITY_COLUMNS[:2]]
    new, top = assign_surrogate_keys(new, key, prev.max_keys.get(spec.name, 0), order)
    rest = table.join(touched, table[name].eqNullSafe(touched["_touched"]), "left_anti")
    rows = [frame.select(spec.columns) for frame in (rest, versions.where(F.col(key).isNotNull()), new)]
    return Repaired(attempt.write(spec.name, fx.union_all(rows)), top, changed)


def _lines_to_resolve(spark: SparkSession, stored: Parts, late: Parts, done: dict[str, Repaired]) -> DataFrame:
    """Typed lines of the late batches, and all lines of a row id and stored batch where one looks up a changed value."""
    lines = stage_sales(landed_rows(spark, stored), keep=["load_date"])
    hits, marked = [], lines
    for lookup in fx.SALES_LOOKUPS:
        natural = model.DIMENSION_BY_NAME[lookup.dimension].natural_key
        column = next(line for line, dimension in lookup.on if dimension == natural)
        changed = done[lookup.dimension].changed.select(F.col("changed").alias(column), F.lit(True).alias(f"_{lookup.name}"))
        marked = marked.join(changed, column, "left")
        hits.append(F.coalesce(f"_{lookup.name}", F.lit(False)))
    pairs = marked.where(reduce(lambda a, b: a | b, hits)).select("load_date", "row_id").distinct()
    return lines.join(pairs, ["load_date", "row_id"], "left_semi").unionByName(
        stage_sales(landed_rows(spark, late), keep=["load_date"])
    )


def fold_in(spark: SparkSession, store: SnapshotStore, missed: DataFrame) -> Snapshot:
    """Bring the batches of ``missed`` into the stored tables, and publish them together.

    The new tables equal, up to the values of surrogate keys, those of a load of all
    batches in the order of their dates. The stored ones stay readable until then, and
    for good if a batch breaks a rule, conflicts with itself or is already loaded.
    """
    prev = store.latest()
    if not prev.tables:
        raise NoInputError("there are no stored tables to fold batches into")
    missed = missed.select("load_date", *FEED_COLUMNS)
    dates, failure = check_batches(missed)
    if not dates:
        raise NoInputError("there are no missed rows")
    if failure is not None:
        raise ConformanceError(f"batch {failure[0]} breaks: {failure[1]}")
    again = sorted({day.isoformat() for day in dates} & set(prev.dates))
    if again:
        raise LateBatchError(f"already loaded: {', '.join(again)}")

    attempt = store.new_attempt(dates[-1])
    late = land(attempt, missed)
    done: dict[str, Repaired] = {}
    for name, repaired in each_level(
        lambda name: _repair(spark, attempt, prev, prev.parts, late, model.DIMENSION_BY_NAME[name], done)
    ):
        done[name] = repaired
    paths = prev.tables | {name: repaired.path for name, repaired in done.items()}

    lines = spark.read.parquet(attempt.write("lines", _lines_to_resolve(spark, prev.parts, late, done)))
    histories = {
        name: fx.for_lookup(spark.read.parquet(paths[name]), done[name].top) for name in ("customer", "product", "city", "ship_mode")
    }
    found = fx.collapse(fx.resolve_fact_keys_as_of(lines, histories, (model.CALENDAR_START, model.CALENDAR_END)))
    found = spark.read.schema(RESOLVED_SCHEMA).parquet(attempt.write("found", found))
    twice = found.groupBy("load_date", "row_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").orderBy("load_date", "row_id")
    conflict = twice.first()
    if conflict is not None:
        raise fx.RowIdConflict(f"batch {conflict['load_date']}: row id {conflict['row_id']} has {conflict['n']} different lines")

    # only the load dates with lines resolved anew get new folders
    resolved = prev.parts.get(RESOLVED, {})
    renewed = {str(r["load_date"]) for r in lines.select("load_date").distinct().collect()}
    before = read_folders(spark, [resolved[day] for day in renewed & resolved.keys()], RESOLVED_SCHEMA)
    kept = before.join(lines, ["load_date", "row_id"], "left_anti")
    resolved = {day: folder for day, folder in resolved.items() if day not in renewed}
    resolved |= write_by_date(attempt, kept.unionByName(found))

    ids = spark.read.parquet(attempt.write("row_ids", lines.select("row_id").distinct()))
    latest = fx.latest_per_key(read_folders(spark, resolved.values(), RESOLVED_SCHEMA).join(ids, "row_id", "left_semi"))
    latest = spark.read.schema(fx.FACT_SCHEMA).parquet(attempt.write("latest", latest))
    paths[model.FACT_TABLE], fact_parts = replace_rows(spark, attempt, prev.parts, ids, latest)
    snapshot = Snapshot(
        seq=prev.seq + 1,
        load_date=max(prev.load_date, dates[-1]),
        tables=paths,
        max_keys=prev.max_keys | {name: repaired.top for name, repaired in done.items()},
        parts=joined(prev.parts, late) | fact_parts | {RESOLVED: resolved},
        dates=sorted([*prev.dates, *(day.isoformat() for day in dates)]),
    )
    store.publish(snapshot)
    return snapshot
