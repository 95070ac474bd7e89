"""Checks and profiles of the landed feed itself, before (or without) loading it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starbuild.functions.typing import trimmed, try_us_date
from starbuild.operators.conform import rule_violations
from starbuild.operators.facts import union_all
from starbuild.operators.staging import FEED_COLUMNS, STAGE_SALES_COLUMNS, members, stage_sales, unreadable_values
from starbuild.plans import sales_model as sm
from starbuild.plans.model import read_feed


def stage_sales_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed feed lines (one per row with a row id), with their load date."""
    return stage_sales(read_feed(spark, data_dir), keep=["load_date"]).select("load_date", *STAGE_SALES_COLUMNS)


def staged_members(dimension: str):
    """A job returning the distinct staged members of one dimension for every batch."""
    spec = sm.DIMENSION_BY_NAME[dimension]

    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        return members(read_feed(spark, data_dir), spec, by=["load_date"])

    run.__name__ = f"stage_{dimension}"
    run.__doc__ = (
        f"Distinct trimmed {dimension} members of each batch (load_date, "
        + ", ".join(c for c, _ in spec.members)
        + f"), from rows whose {spec.guard} is not NULL."
    )
    return run


stage_country = staged_members("country")
stage_region = staged_members("region")
stage_state = staged_members("state")
stage_city = staged_members("city")
stage_category = staged_members("category")
stage_subcategory = staged_members("subcategory")
stage_segment = staged_members("segment")
stage_ship_mode = staged_members("ship_mode")
stage_product = staged_members("product")
stage_customer = staged_members("customer")


def cast_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dates and numbers that cannot be typed and would abort the fact step."""
    return unreadable_values(read_feed(spark, data_dir), keep=["load_date", "source_file"])


def duplicate_product_ids(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k product ids with most distinct variants when all rows form one batch."""
    staged = members(read_feed(spark, data_dir), sm.PRODUCT)
    counted = staged.groupBy("product_id").agg(F.count(F.lit(1)).alias("variants")).where("variants > 1")
    return counted.orderBy(F.desc("variants"), F.asc("product_id")).limit(k)


def row_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch, row ids with two or more distinct typed lines.

    Lines are dealt by row id first, so no task compares more of them than its share.
    """
    typed = stage_sales(read_feed(spark, data_dir), keep=["load_date"]).repartition("load_date", "row_id").distinct()
    return typed.groupBy("load_date", "row_id").agg(F.count(F.lit(1)).alias("variants")).where("variants > 1")


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch: rows, distinct 21-column rows, and rows that repeat another.

    Rows are dealt by their values first, so no task compares more of them than its share.
    """
    feed = read_feed(spark, data_dir).repartition("load_date", *FEED_COLUMNS)
    per_tuple = feed.groupBy("load_date", *FEED_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    out = per_tuple.groupBy("load_date").agg(
        F.sum("n").cast("long").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    )
    return out.withColumn("repeated_rows", F.col("rows") - F.col("distinct_rows"))


def shared_postal_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch, postal codes carried by two or more distinct city names."""
    feed = read_feed(spark, data_dir).where(F.col("city").isNotNull() & F.col("postal_code").isNotNull())
    pairs = feed.select("load_date", trimmed("postal_code").alias("postal_code"), trimmed("city").alias("city")).distinct()
    return pairs.groupBy("load_date", "postal_code").agg(F.count(F.lit(1)).alias("city_names")).where("city_names > 1")


def late_lines_by_batch(spark: SparkSession, data_dir: str, max_age_days: int = 120) -> DataFrame:
    """Per batch: lines with a readable order date, those older than ``max_age_days``, oldest date."""
    feed = read_feed(spark, data_dir).where(F.col("row_id").isNotNull())
    lines = feed.select("load_date", try_us_date("order_date").alias("od")).where(F.col("od").isNotNull())
    return lines.groupBy("load_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.datediff("load_date", "od") > max_age_days).alias("late_rows"),
        F.min("od").alias("oldest_order_date"),
    )


def _column_values(feed: DataFrame) -> DataFrame:
    """Long form of the 21 business columns: (column_name, value), one row per cell."""
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in FEED_COLUMNS])
    return feed.select(F.explode(cells).alias("c")).select("c.column_name", "c.value")


def landing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per business column: NULLs, blanks, padded values, distinct values, longest value.

    Cells are counted per (column, value) first, which combines map-side, so
    the second aggregation sees each distinct value of a column once.
    """
    per_value = _column_values(read_feed(spark, data_dir)).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("n")
    )
    v = F.col("value")
    n = F.col("n")
    out = per_value.groupBy("column_name").agg(
        F.sum(F.when(v.isNull(), n).otherwise(0)).cast("long").alias("null_count"),
        F.sum(F.when(v.isNotNull() & (F.trim(v) == ""), n).otherwise(0)).cast("long").alias("blank_count"),
        F.sum(F.when(v.startswith(" ") | v.endswith(" "), n).otherwise(0)).cast("long").alias("padded_count"),
        F.count(v).alias("distinct_count"),
        F.max(F.length(v)).cast("int").alias("max_length"),
    )
    return out


def landing_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source file and batch: rows, rows without a row id, distinct trimmed row ids."""
    feed = read_feed(spark, data_dir)
    return feed.groupBy("source_file", "load_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("row_id").isNull()).alias("null_row_ids"),
        F.countDistinct(trimmed("row_id")).alias("distinct_row_ids"),
    )


def resent_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch: distinct typed lines, those whose row id came in an earlier batch, corrections.

    A line is resent when its row id's first batch is earlier than its own,
    and unchanged when the first batch of its (row id, order id, dates,
    measures) is earlier: two running minimums over windows keyed by row id,
    so both tests share the shuffle that deals lines by row id for dropping
    repeats, and no line is compared pairwise.
    """
    typed = stage_sales(read_feed(spark, data_dir), keep=["load_date"]).repartition("row_id").distinct()
    body = ["order_id", "order_date", "ship_date", "sales", "quantity", "discount", "profit"]
    first_of_id = F.min("load_date").over(Window.partitionBy("row_id"))
    first_of_body = F.min("load_date").over(Window.partitionBy("row_id", *body))
    flagged = typed.select(
        "load_date",
        (first_of_id < F.col("load_date")).alias("_resent"),
        (first_of_body < F.col("load_date")).alias("_same_before"),
    )
    return flagged.groupBy("load_date").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if("_resent").alias("resent_lines"),
        F.count_if(F.col("_resent") & ~F.col("_same_before")).alias("corrected_lines"),
    )


def customer_concentration(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k customer ids (NULL as one group) holding the most feed rows, with their share."""
    feed = read_feed(spark, data_dir)
    total = feed.count()
    groups = feed.groupBy(trimmed("customer_id").alias("customer_id")).agg(F.count(F.lit(1)).alias("rows"))
    order = [F.desc("rows"), F.asc_nulls_last("customer_id")]
    top = groups.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "customer_id",
        "rows",
        (F.col("rows") / F.lit(float(total)) if total else F.lit(None).cast("double")).alias("share"),
    )


def approx_customers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order month: exact rows and a HyperLogLog++ estimate of distinct customers (1% rsd)."""
    feed = read_feed(spark, data_dir).where(F.col("row_id").isNotNull() & F.col("customer_id").isNotNull())
    lines = feed.select(try_us_date("order_date").alias("od"), trimmed("customer_id").alias("cid")).where(
        F.col("od").isNotNull()
    )
    return lines.groupBy(F.year("od").cast("int").alias("year"), F.month("od").cast("int").alias("month")).agg(
        F.count(F.lit(1)).alias("rows"), F.approx_count_distinct("cid", 0.01).cast("double").alias("customers_estimate")
    )


def approx_landing_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per business column: exact NULL count and a HyperLogLog++ distinct estimate (1% rsd).

    One sketch per column and partition is merged in the final aggregation,
    so memory stays fixed however many values a column has.
    """
    cells = _column_values(read_feed(spark, data_dir))
    return cells.groupBy("column_name").agg(
        F.count_if(F.col("value").isNull()).alias("null_count"),
        F.approx_count_distinct("value", 0.01).cast("double").alias("distinct_estimate"),
    )


def schema_conform_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table column and rule: members (distinct per batch) or typed rows breaking it.

    Lines are checked on their trimmed text (a measure is NULL exactly when
    its text is), so an unreadable value does not stop the report.
    """
    feed = read_feed(spark, data_dir)
    checks = [
        rule_violations(members(feed, spec, ["load_date"]), spec.name, spec.max_length, spec.not_null)
        for spec in sm.DIMENSIONS
    ]
    lines = feed.where(F.col("row_id").isNotNull()).select(
        *[trimmed(c).alias(c) for c in ["row_id", "order_id", "sales", "quantity", "discount", "profit"]]
    )
    checks.append(rule_violations(lines, sm.FACT_TABLE, sm.FACT_MAX_LENGTH, sm.FACT_NOT_NULL))
    return union_all(checks)
