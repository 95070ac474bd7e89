"""Fact loading: key resolution, collapse with a conflict check, upsert, audits."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starbuild.functions.typing import date_key
from starbuild.operators.scd2 import current_rows
from starbuild.operators.specs import Lookup

# Columns of the sales fact table, in order.
FACT_COLUMNS = [
    "row_id",
    "order_id",
    "order_date_key",
    "ship_date_key",
    "customer_key",
    "product_key",
    "city_key",
    "ship_mode_key",
    "quantity",
    "sales",
    "discount",
    "discount_amount",
    "revenue",
    "profit",
]

FACT_SCHEMA = (
    "row_id string, order_id string, order_date_key int, ship_date_key int, customer_key long, "
    "product_key long, city_key long, ship_mode_key long, quantity long, sales double, discount double, "
    "discount_amount double, revenue double, profit double"
)

# Partition column of the stored fact table: the order year.
FACT_PARTITION = "_year"


def order_year():
    """The order year of a fact row, from its yyyymmdd order date key."""
    return (F.col("order_date_key") / 10000).cast("int")


# The dimension lookups of a sales line, and the two calendar lookups.
SALES_LOOKUPS = (
    Lookup("customer", "customer", (("customer_id", "customer_id"),), "customer_key"),
    Lookup("product", "product", (("product_id", "product_id"),), "product_key"),
    Lookup("city", "city", (("postal_code", "postal_code"), ("city", "city_name")), "city_key"),
    Lookup("ship_mode", "ship_mode", (("ship_mode", "ship_mode"),), "ship_mode_key"),
)
DATE_LOOKUPS = (("order_date", "order_date_key"), ("ship_date", "ship_date_key"))


#: Up to this many versions, a dimension goes whole to every worker that looks values up in it.
WHOLE_DIMENSION = 4_000_000


class RowIdConflict(RuntimeError):
    """A row id carries two different resolved lines in one batch."""


def for_lookup(dim: DataFrame, versions: int) -> DataFrame:
    """A dimension with so many versions as the smaller side of a join with sales lines.

    When every worker has the whole dimension, the lines stay where they are, and a
    product that most of them name needs no task of its own. Larger ones are joined by key.
    """
    return F.broadcast(dim) if versions <= WHOLE_DIMENSION else dim


def _lookup_table(dim: DataFrame, lk: Lookup) -> DataFrame:
    return current_rows(dim).select(*[F.col(d).alias(s) for s, d in lk.on], F.col(lk.key))


def _in_calendar(c: str, start: dt.date, end: dt.date):
    return F.col(c).between(F.lit(start), F.lit(end))


def resolve_fact_keys(
    typed: DataFrame, dims: dict[str, DataFrame], calendar: tuple[dt.date, dt.date]
) -> DataFrame:
    """Replace business values by the keys of current dimension rows (inner lookups).

    Lines with no match drop out; a value matching two current rows yields two
    lines. The calendar lookups keep dates inside the calendar range and turn
    them into yyyymmdd keys, which is what joining the calendar table gives.
    """
    start, end = calendar
    out = typed.where(_in_calendar("order_date", start, end) & _in_calendar("ship_date", start, end))
    for lk in SALES_LOOKUPS:
        out = out.join(_lookup_table(dims[lk.dimension], lk), [s for s, _ in lk.on], "inner")
    return out.select(
        "row_id",
        "order_id",
        date_key("order_date").alias("order_date_key"),
        date_key("ship_date").alias("ship_date_key"),
        *FACT_COLUMNS[4:],
    )


def collapse(resolved: DataFrame) -> DataFrame:
    """Identical resolved lines become one."""
    return resolved.distinct()


def conflicting_row_ids(collapsed: DataFrame) -> DataFrame:
    """Row ids left with more than one line after collapsing."""
    return collapsed.groupBy("row_id").agg(F.count(F.lit(1)).alias("variants")).where("variants > 1")


def check_no_conflicts(collapsed: DataFrame) -> None:
    bad = conflicting_row_ids(collapsed).limit(5).collect()
    if bad:
        ids = ", ".join(f"{r['row_id']} ({r['variants']} lines)" for r in bad)
        raise RowIdConflict(f"row ids with different resolved lines: {ids}")


def upsert(target: DataFrame, source: DataFrame, key: str = "row_id") -> DataFrame:
    """Matched rows are replaced whole by the source, new ones added, the rest kept."""
    kept = target.join(source.select(key), key, "left_anti")
    return kept.unionByName(source.select(*target.columns))


def upsert_changes(target: DataFrame, source: DataFrame, key: str = "row_id") -> DataFrame:
    """Counts of source rows that are new, that change a target row, or that equal it."""
    cols = [c for c in source.columns if c != key]
    t = target.select(key, F.struct(*cols).alias("_old"))
    s = source.select(key, F.struct(*cols).alias("_new"))
    j = s.join(t, key, "left")
    return j.agg(
        F.count_if(F.col("_old").isNull()).alias("inserted_rows"),
        F.count_if(F.col("_old").isNotNull() & ~F.col("_old").eqNullSafe(F.col("_new"))).alias("updated_rows"),
        F.count_if(F.col("_old").isNotNull() & F.col("_old").eqNullSafe(F.col("_new"))).alias("unchanged_rows"),
    )


def key_coverage(typed: DataFrame, dims: dict[str, DataFrame], calendar: tuple[dt.date, dt.date]) -> DataFrame:
    """Per lookup, typed lines whose value matches no current row (NULL never matches).

    One pass: each lookup is a left join against the *distinct* key values of
    the current rows, so it cannot fan out; one line can count in several.
    Returns columns ``lookup`` and ``unmatched_rows``, zeros included.
    """
    start, end = calendar
    t = typed
    flags = []
    for i, lk in enumerate(SALES_LOOKUPS):
        cols = [s for s, _ in lk.on]
        keys = current_rows(dims[lk.dimension]).select(*[F.col(d).alias(s) for s, d in lk.on]).distinct()
        keys = keys.withColumn(f"_hit{i}", F.lit(True))
        t = t.join(keys, cols, "left")
        flags.append((lk.name, F.col(f"_hit{i}").isNull()))
    for c, _ in DATE_LOOKUPS:
        flags.append((c, ~F.coalesce(_in_calendar(c, start, end), F.lit(False))))
    counts = t.agg(*[F.count_if(cond).alias(name) for name, cond in flags])
    return counts.select(
        F.explode(
            F.array(*[F.struct(F.lit(name).alias("lookup"), F.col(name).alias("unmatched_rows")) for name, _ in flags])
        ).alias("x")
    ).select("x.lookup", "x.unmatched_rows")


def fact_summary(fact: DataFrame) -> DataFrame:
    """Rows, total revenue and profit, earliest and latest order date key."""
    return fact.agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.sum("revenue").alias("total_revenue"),
        F.sum("profit").alias("total_profit"),
        F.min("order_date_key").alias("min_order_date_key"),
        F.max("order_date_key").alias("max_order_date_key"),
    )


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def counts_side_by_side(parts: list[tuple[str, DataFrame]]) -> DataFrame:
    """One row holding ``count(*)`` of each named DataFrame, from one aggregation.

    The inputs are tagged and unioned instead of joining single-row results,
    so no cartesian product appears in the plan.
    """
    tagged = union_all([df.select(F.lit(name).alias("_part")) for name, df in parts])
    return tagged.agg(*[F.count_if(F.col("_part") == F.lit(name)).alias(name) for name, _ in parts])


def lookup_as_of(lines: DataFrame, history: DataFrame, lk: Lookup, how: str = "inner") -> DataFrame:
    """Join lines to the versions of a dimension that were current at each line's batch.

    ``history`` holds every version with its validity; a version is current
    right after the batch of ``load_date`` when it started on or before that
    day and ends after it. The equality columns drive the join; the validity
    test is a residual condition evaluated per matching key.
    """
    h = history.select(
        *[F.col(d).alias(f"_k{i}") for i, (_, d) in enumerate(lk.on)],
        F.col(lk.key),
        F.col("eff_start_date").alias("_vs"),
        F.col("eff_end_date").alias("_ve"),
    )
    cond = None
    for i, (s, _) in enumerate(lk.on):
        c = lines[s] == h[f"_k{i}"]
        cond = c if cond is None else cond & c
    cond = cond & (h["_vs"] <= lines["load_date"]) & (lines["load_date"] < h["_ve"])
    joined = lines.join(h, cond, how)
    if how in ("left_anti", "left_semi"):
        return joined
    return joined.drop(*[f"_k{i}" for i in range(len(lk.on))], "_vs", "_ve")


def resolve_fact_keys_as_of(
    typed: DataFrame, histories: dict[str, DataFrame], calendar: tuple[dt.date, dt.date]
) -> DataFrame:
    """:func:`resolve_fact_keys` for lines of many batches at once (``load_date`` kept)."""
    start, end = calendar
    out = typed.where(_in_calendar("order_date", start, end) & _in_calendar("ship_date", start, end))
    for lk in SALES_LOOKUPS:
        out = lookup_as_of(out, histories[lk.dimension], lk)
    return out.select(
        "load_date",
        "row_id",
        "order_id",
        date_key("order_date").alias("order_date_key"),
        date_key("ship_date").alias("ship_date_key"),
        *FACT_COLUMNS[4:],
    )


def latest_per_key(collapsed: DataFrame, key: str = "row_id") -> DataFrame:
    """The upsert of many batches: each key keeps its line from the latest batch."""
    cols = [c for c in FACT_COLUMNS if c != key]
    return (
        collapsed.groupBy(key)
        .agg(F.max_by(F.struct(*cols), "load_date").alias("_v"))
        .select(key, *[F.col(f"_v.{c}").alias(c) for c in cols])
    )
