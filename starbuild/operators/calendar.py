"""Calendar dimension: one row per day between two dates, inclusive."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starbuild.functions.calendar import calendar_columns


def date_spine(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """Column ``full_date``: every day from ``start`` to ``end``."""
    days = (end - start).days + 1
    return spark.range(max(days, 0)).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("full_date"))


def calendar(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """The calendar dimension: yyyymmdd key, parts, names, ISO week, weekday 0 = Sunday."""
    return date_spine(spark, start, end).select(*calendar_columns("full_date"))


def calendar_from_dates(dates: DataFrame, column: str) -> DataFrame:
    """Whole years covering the non-NULL dates of ``column``; empty when there are none.

    The bounds come from one aggregate; the days are generated by Spark with
    ``sequence`` and ``explode`` so nothing passes through the Python driver.
    """
    bounds = dates.agg(F.min(column).alias("lo"), F.max(column).alias("hi")).where(F.col("lo").isNotNull())
    days = bounds.select(
        F.explode(
            F.sequence(
                F.make_date(F.year("lo"), F.lit(1), F.lit(1)),
                F.make_date(F.year("hi"), F.lit(12), F.lit(31)),
                F.expr("interval 1 day"),
            )
        ).alias("full_date")
    )
    return days.select(*calendar_columns("full_date"))
