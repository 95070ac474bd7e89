"""Calendar attributes of a date column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starbuild.functions.typing import col_, date_key

# Output columns of the calendar dimension, in order.
CALENDAR_COLUMNS = [
    "date_key",
    "full_date",
    "year",
    "quarter",
    "month",
    "month_name",
    "week",
    "day",
    "day_of_week",
    "day_name",
    "is_weekend",
]


def calendar_columns(d: str | Column) -> list[Column]:
    """yyyymmdd key, parts, English three-letter names, ISO week, weekday 0 = Sunday."""
    d = col_(d)
    dow = (F.dayofweek(d) - 1).cast("int")
    return [
        date_key(d).alias("date_key"),
        d.alias("full_date"),
        F.year(d).cast("int").alias("year"),
        F.quarter(d).cast("int").alias("quarter"),
        F.month(d).cast("int").alias("month"),
        F.date_format(d, "MMM").alias("month_name"),
        F.weekofyear(d).cast("int").alias("week"),
        F.dayofmonth(d).cast("int").alias("day"),
        dow.alias("day_of_week"),
        F.date_format(d, "EEE").alias("day_name"),
        dow.isin(0, 6).alias("is_weekend"),
    ]
