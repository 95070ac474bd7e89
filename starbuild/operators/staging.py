"""Staging: distinct dimension members and the typed sales view of a feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starbuild.functions.typing import (
    to_double,
    to_rounded_long,
    trimmed,
    try_double,
    try_us_date,
    us_date,
)
from starbuild.operators.specs import DimensionSpec

# The 21 business columns of a landed sales line, in file order.
FEED_COLUMNS = [
    "row_id",
    "order_id",
    "order_date",
    "ship_date",
    "ship_mode",
    "customer_id",
    "customer_name",
    "segment",
    "country",
    "city",
    "state",
    "postal_code",
    "region",
    "product_id",
    "category",
    "sub_category",
    "product_name",
    "sales",
    "quantity",
    "discount",
    "profit",
]

# Text columns of the typed sales view (trimmed, kept as text).
SALES_TEXT_COLUMNS = [
    "row_id",
    "order_id",
    "ship_mode",
    "customer_id",
    "country",
    "city",
    "state",
    "postal_code",
    "region",
    "product_id",
]

# Columns of the typed sales view, in order (load_date first when present).
STAGE_SALES_COLUMNS = [
    "row_id",
    "order_id",
    "order_date",
    "ship_date",
    "ship_mode",
    "customer_id",
    "country",
    "city",
    "state",
    "postal_code",
    "region",
    "product_id",
    "sales",
    "quantity",
    "discount",
    "discount_amount",
    "revenue",
    "profit",
]

MEASURE_COLUMNS = ["sales", "quantity", "discount", "profit"]
DATE_COLUMNS = ["order_date", "ship_date"]


def members(feed: DataFrame, spec: DimensionSpec, by: list[str] | None = None) -> DataFrame:
    """Distinct trimmed member tuples of rows whose guard is non-NULL.

    The guard is tested before trimming, so an all-blank value becomes the
    empty-string member. ``by`` adds grouping columns (such as ``load_date``)
    so the members of many batches come out of one aggregation.
    """
    by = by or []
    cols = [F.col(c) for c in by] + [trimmed(src).alias(dst) for dst, src in spec.members]
    return feed.where(F.col(spec.guard).isNotNull()).select(*cols).distinct()


def all_members(feed: DataFrame, specs: list[DimensionSpec], by: list[str]) -> DataFrame:
    """:func:`members` of all dimensions from one pass over the feed: ``by``, ``dimension`` and ``m0``, ``m1``, ...

    The values stand in the order of each dimension's members; :func:`members_of` names them.
    """
    width = max(len(spec.members) for spec in specs)
    entries = []
    for spec in specs:
        values = [trimmed(src) for _, src in spec.members]
        values += [F.lit(None).cast("string")] * (width - len(values))
        entry = F.struct(F.lit(spec.name).alias("dimension"), *[v.alias(f"m{i}") for i, v in enumerate(values)])
        entries.append(F.when(F.col(spec.guard).isNotNull(), entry))
    return feed.select(*by, F.explode(F.array_compact(F.array(*entries))).alias("_m")).select(*by, "_m.*").distinct()


def members_of(staged: DataFrame, spec: DimensionSpec, by: list[str]) -> DataFrame:
    """The members of one dimension out of rows of :func:`all_members` that hold only its own."""
    return staged.select(*by, *[F.col(f"m{i}").alias(name) for i, (name, _) in enumerate(spec.members)])


def stage_sales(feed: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Typed sales lines: one per feed row with a non-NULL row_id, repeats kept.

    Text is trimmed, dates are read as M/d/yyyy, measures become doubles and
    quantity a whole number rounded half away from zero. The casts are strict:
    evaluating the result fails on an unreadable value.
    """
    keep = keep or []
    sales = to_double("sales")
    discount = to_double("discount")
    cols = [F.col(c) for c in keep]
    cols += [trimmed(c).alias(c) for c in ["row_id", "order_id"]]
    cols += [us_date("order_date").alias("order_date"), us_date("ship_date").alias("ship_date")]
    cols += [trimmed(c).alias(c) for c in SALES_TEXT_COLUMNS[2:]]
    cols += [
        sales.alias("sales"),
        to_rounded_long("quantity").alias("quantity"),
        discount.alias("discount"),
        (sales * discount).alias("discount_amount"),
        (sales * (F.lit(1.0) - discount)).alias("revenue"),
        to_double("profit").alias("profit"),
    ]
    return feed.where(F.col("row_id").isNotNull()).select(*cols)


def unreadable_values(feed: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per non-NULL date or number of a row with a row_id that cannot be typed.

    These are exactly the values that make :func:`stage_sales` fail. Columns:
    the ``keep`` columns, row_id (trimmed), column_name and value as stored.
    """
    keep = keep or []
    checks = [(c, try_us_date(c)) for c in DATE_COLUMNS] + [(c, try_double(c)) for c in MEASURE_COLUMNS]
    entries = F.array(
        *[
            F.struct(F.lit(name).alias("column_name"), F.col(name).alias("value"), parsed.isNull().alias("bad"))
            for name, parsed in checks
        ]
    )
    return (
        feed.where(F.col("row_id").isNotNull())
        .select(*[F.col(c) for c in keep], trimmed("row_id").alias("row_id"), F.explode(entries).alias("e"))
        .where(F.col("e.value").isNotNull() & F.col("e.bad"))
        .select(*keep, "row_id", F.col("e.column_name").alias("column_name"), F.col("e.value").alias("value"))
    )
