"""Column rules of the target tables: NOT NULL and length limits.

Parquet accepts NULL in any column and does not check string lengths, so the
rules are tested here, on the values headed for each table, before anything is
written. One aggregation per table counts every rule at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class ConformanceError(RuntimeError):
    """Values headed for a table break its NOT NULL or length rules."""


def rule_violations(
    df: DataFrame, table: str, max_length: dict[str, int], not_null: tuple[str, ...], by: list[str] | None = None
) -> DataFrame:
    """Rows: [by...], table_name, column_name, rule, violations (zeros included)."""
    by = by or []
    rules = []
    for col, limit in max_length.items():
        rules.append((col, "max_length", F.length(F.col(col)) > F.lit(limit)))
    for col in not_null:
        rules.append((col, "not_null", F.col(col).isNull()))
    aggs = [F.count_if(cond).alias(f"_r{i}") for i, (_, _, cond) in enumerate(rules)]
    counted = df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(table).alias("table_name"),
                F.lit(col).alias("column_name"),
                F.lit(rule).alias("rule"),
                F.col(f"_r{i}").alias("violations"),
            )
            for i, (col, rule, _) in enumerate(rules)
        ]
    )
    return counted.select(*by, F.explode(entries).alias("v")).select(*by, "v.*")
