"""SCD2 history of many batches in one pass, equal to applying them one by one.

Applying batches in load-date order, from an empty table, with the rules of
:mod:`starbuild.operators.scd2`, gives a history that can be stated per
natural key ``k`` (tracked values never NULL, which the column rules ensure):

* after any batch in which ``k`` is staged, its current rows are exactly the
  batch's resolved members of ``k``;
* a member ``t`` of batch ``D`` opens a new version at ``D`` unless it is the
  only member of ``k`` in ``D`` and was also a member at ``k``'s previous
  batch (then the version open since then simply stays current);
* a version closes at the first later batch of ``k`` in which it is not the
  only member (``eff_end_date`` = that batch's load date).

With ``prev(k, D)`` the previous batch that staged ``k`` this needs a lag over
each key's batches, one join and one running ``last`` per (key, values), all
partitioned by key, so a key's work is bounded by its number of batches, not
its number of feed rows. Members with a NULL natural key never match a row and
get a new current version in every batch. Dimensions with no tracked values
keep each name once, from its first batch.

Because no version opens and closes in the same batch, the rows current right
after batch ``D`` are those with ``eff_start_date <= D < eff_end_date``; that
is how children look up parents (:func:`valid_at`).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starbuild.operators.keys import assign_surrogate_keys
from starbuild.operators.scd2 import OPEN_END
from starbuild.operators.specs import DimensionSpec


def valid_at(version_start: Column, version_end: Column, day: Column) -> Column:
    """A version is current right after the batch loaded on ``day``."""
    return (version_start <= day) & (day < version_end)


def resolve_parent_as_of(staged: DataFrame, spec: DimensionSpec, parent_history: DataFrame, parent_spec) -> DataFrame:
    """Members of every batch with the parent name replaced by the key current at that batch."""
    if spec.parent is None:
        return staged
    link = spec.parent
    p = parent_history.select(
        F.col(parent_spec.natural_key).alias("_pname"),
        F.col(parent_spec.key).alias(link.key_column),
        F.col("eff_start_date").alias("_ps"),
        F.col("eff_end_date").alias("_pe"),
    )
    cond = (staged[link.name_column] == p["_pname"]) & valid_at(p["_ps"], p["_pe"], staged["load_date"])
    return staged.join(p, cond, "inner").select("load_date", *spec.value_columns)


def history_versions(resolved: DataFrame, spec: DimensionSpec) -> DataFrame:
    """All versions (without surrogate keys) from members of every batch.

    ``resolved`` holds ``load_date`` and the spec's value columns, one row per
    distinct resolved member of a batch.
    """
    nk = spec.natural_key
    values = spec.value_columns
    if spec.insert_only:
        first = resolved.groupBy(*values).agg(F.min("load_date").alias("eff_start_date"))
        return first.select(
            *values, "eff_start_date", F.lit(OPEN_END).alias("eff_end_date"), F.lit(True).alias("is_current")
        )

    # NULL natural keys: a fresh current version in every batch.
    null_keyed = resolved.where(F.col(nk).isNull()).select(
        *values,
        F.col("load_date").alias("eff_start_date"),
        F.lit(OPEN_END).alias("eff_end_date"),
        F.lit(True).alias("is_current"),
    )
    keyed = resolved.where(F.col(nk).isNotNull())

    by_key = Window.partitionBy(nk).orderBy("load_date")
    batches = (
        keyed.groupBy(nk, "load_date")
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_prev", F.lag("load_date").over(by_key))
        .withColumn("_next", F.lead("load_date").over(by_key))
    )
    rows = keyed.join(batches, [nk, "load_date"])
    in_prev = keyed.select(F.col("load_date").alias("_prev"), *values, F.lit(True).alias("_in_prev"))
    rows = rows.join(in_prev, ["_prev", *values], "left")
    opens = ~((F.col("_n") == 1) & F.coalesce(F.col("_in_prev"), F.lit(False)))
    by_value = Window.partitionBy(*values).orderBy("load_date").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn(
        "_opened", F.last(F.when(opens, F.col("load_date")), ignorenulls=True).over(by_value)
    )
    versions = rows.groupBy(*values, "_opened").agg(F.max_by("_next", "load_date").alias("_end"))
    tracked = versions.select(
        *values,
        F.col("_opened").alias("eff_start_date"),
        F.coalesce(F.col("_end"), F.lit(OPEN_END)).alias("eff_end_date"),
        F.col("_end").isNull().alias("is_current"),
    )
    return tracked.unionByName(null_keyed)


def keyed_history(resolved: DataFrame, spec: DimensionSpec) -> tuple[DataFrame, int]:
    """The dimension table (all versions with surrogate keys) and its highest key."""
    versions = history_versions(resolved, spec)
    keyed, top = assign_surrogate_keys(versions, spec.key, 0, [*spec.value_columns, "eff_start_date", "eff_end_date"])
    return keyed.select(*spec.columns), top


def counts_after_each_batch(history: DataFrame, dates: DataFrame) -> DataFrame:
    """Per load date: rows (versions started by then) and current rows right after it.

    Versions open (+1) at their start date and leave the current set (-1) at
    their end date; running sums over the batch dates give both counts. Only
    one row per distinct date is windowed, so the work does not grow with the
    table beyond one aggregation.
    """
    opened = history.groupBy(F.col("eff_start_date").alias("load_date")).agg(F.count(F.lit(1)).alias("_o"))
    closed = (
        history.where(~F.col("is_current"))
        .groupBy(F.col("eff_end_date").alias("load_date"))
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    per_day = dates.select("load_date").distinct().join(opened, "load_date", "left").join(closed, "load_date", "left")
    w = Window.orderBy("load_date").rowsBetween(Window.unboundedPreceding, 0)
    return per_day.select(
        "load_date",
        F.sum(F.coalesce("_o", F.lit(0))).over(w).cast("long").alias("total_rows"),
        (F.sum(F.coalesce("_o", F.lit(0))).over(w) - F.sum(F.coalesce("_c", F.lit(0))).over(w))
        .cast("long")
        .alias("current_rows"),
    )


def as_of(history: DataFrame, day: dt.date) -> DataFrame:
    """Versions valid on ``day``: ``eff_start_date <= day < eff_end_date``."""
    return history.where(valid_at(F.col("eff_start_date"), F.col("eff_end_date"), F.lit(day)))
