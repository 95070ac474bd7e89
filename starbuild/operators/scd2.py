"""SCD Type 2 building blocks, generic over :class:`DimensionSpec`.

A dimension table holds every version of every member: surrogate key, natural
key, values, ``eff_start_date``, ``eff_end_date`` and ``is_current``. One batch
is applied by pure DataFrame functions:

* members are resolved against the *current* rows of their parent (an inner
  join on the parent's name; a member without a parent drops out);
* a current row expires (end = load date, no longer current) when any resolved
  member has its natural key and a different tracked value, where NULL is
  never different;
* a resolved member equal to no still-current row on natural key and tracked
  values (NULL never equal) is inserted as (load date, 9999-12-31, current)
  with a new surrogate key.

Two variants of one natural key in a batch therefore both become current, and
a re-versioned parent re-versions only those of its children that are in the
batch. Insert-only dimensions (no tracked values) just add unseen names.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starbuild.functions.typing import differs
from starbuild.operators.keys import max_key
from starbuild.operators.specs import DimensionSpec

OPEN_END = dt.date(9999, 12, 31)


def empty_dimension(spark: SparkSession, spec: DimensionSpec) -> DataFrame:
    return spark.createDataFrame([], spec.schema)


def current_rows(dim: DataFrame) -> DataFrame:
    """The live versions of a dimension."""
    return dim.where(F.col("is_current"))


def resolve_parent(
    staged: DataFrame, spec: DimensionSpec, parent: DataFrame | None, parent_spec: DimensionSpec | None
) -> DataFrame:
    """Swap the parent's name for the key of each current parent row with that name.

    Members whose parent name matches no current row drop out; a name with two
    current rows yields two resolved members.
    """
    if spec.parent is None:
        return staged
    link = spec.parent
    lookup = current_rows(parent).select(
        F.col(parent_spec.natural_key).alias(link.name_column), F.col(parent_spec.key).alias(link.key_column)
    )
    return staged.join(lookup, link.name_column, "inner").select(*spec.value_columns)


def _changed(spec: DimensionSpec, cur: DataFrame, mem: DataFrame) -> Column:
    """Same natural key and at least one tracked value different (NULL never differs)."""
    return (cur[spec.natural_key] == mem[spec.natural_key]) & reduce(
        lambda a, b: a | b, [differs(cur[c], mem[c]) for c in spec.tracked]
    )


def expiring_keys(current: DataFrame, resolved: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Surrogate keys of current rows that some resolved member changes."""
    if spec.insert_only:
        return current.select(spec.key).limit(0)
    cur = current.alias("c")
    mem = resolved.alias("m")
    return cur.join(mem, _changed(spec, cur, mem), "left_semi").select(cur[spec.key])


def apply_expiry(dim: DataFrame, expired: DataFrame, spec: DimensionSpec, load_date: dt.date) -> DataFrame:
    """Close the rows whose keys are in ``expired``: end date = load date, not current."""
    marks = expired.select(F.col(spec.key), F.lit(True).alias("_expired"))
    joined = dim.join(marks, spec.key, "left")
    hit = F.coalesce(F.col("_expired"), F.lit(False))
    return joined.select(
        *[F.col(c) for c in spec.columns if c not in ("eff_end_date", "is_current")],
        F.when(hit, F.lit(load_date)).otherwise(F.col("eff_end_date")).alias("eff_end_date"),
        F.when(hit, F.lit(False)).otherwise(F.col("is_current")).alias("is_current"),
    ).select(*spec.columns)


def inserts(still_current: DataFrame, resolved: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Resolved members equal to no still-current row on natural key and tracked values."""
    match_cols = [spec.natural_key, *spec.tracked]
    return resolved.join(still_current.select(*match_cols), match_cols, "left_anti")


def change_counts(dim: DataFrame, resolved: DataFrame, staged: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Before expiry: changed members and brand-new members.

    ``changed_rows`` counts resolved members (one per current parent row they
    matched) for which some current row has the same natural key and a
    different tracked value; ``new_rows`` counts staged
    members whose natural key is in no version at all (parent not checked).
    """
    cur = current_rows(dim).alias("c")
    mem = resolved.alias("m")
    if spec.insert_only:
        changed = mem.limit(0)
    else:
        changed = mem.join(cur, _changed(spec, cur, mem), "left_semi")
    new = staged.join(dim.select(spec.natural_key), spec.natural_key, "left_anti")
    from starbuild.operators.facts import counts_side_by_side

    return counts_side_by_side([("changed_rows", changed), ("new_rows", new)])


@dataclass
class Scd2Result:
    """Next version of a dimension and what the batch did to it."""

    table: DataFrame
    inserted: int
    expired: int
    max_key: int


def scd2_apply(
    dim: DataFrame,
    resolved: DataFrame,
    spec: DimensionSpec,
    load_date: dt.date,
    known_max_key: int | None = None,
) -> Scd2Result:
    """Apply one batch of resolved members to a dimension (expire, then insert).

    ``resolved`` holds the spec's value columns, with the parent key already
    looked up (see :func:`resolve_parent`). Expired keys and new members are
    counted in one job; when both are zero the table is returned unchanged.
    New rows get keys after the highest existing key.
    """
    from starbuild.operators.facts import counts_side_by_side
    from starbuild.operators.keys import assign_keys_counted

    top = known_max_key if known_max_key is not None else max_key(dim, spec.key)
    current = current_rows(dim)
    expired = expiring_keys(current, resolved, spec)
    if spec.insert_only:
        still = current
    else:
        still = current.join(expired, spec.key, "left_anti")
    new = inserts(still, resolved, spec)
    counts = counts_side_by_side([("expired", expired), ("inserted", new)]).first()
    expired_n, inserted_n = int(counts["expired"]), int(counts["inserted"])
    if expired_n == 0 and inserted_n == 0:
        return Scd2Result(table=dim, inserted=0, expired=0, max_key=top)
    after_expiry = apply_expiry(dim, expired, spec, load_date) if expired_n else dim
    new = new.select(
        *spec.value_columns,
        F.lit(load_date).alias("eff_start_date"),
        F.lit(OPEN_END).alias("eff_end_date"),
        F.lit(True).alias("is_current"),
    )
    keyed, top_after = assign_keys_counted(new, spec.key, top, inserted_n, spec.value_columns)
    table = after_expiry.unionByName(keyed.select(*spec.columns)) if inserted_n else after_expiry
    return Scd2Result(table=table, inserted=inserted_n, expired=expired_n, max_key=top_after)
