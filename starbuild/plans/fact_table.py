"""The stored fact table: a folder for each order year, and an index that tells the year of each row id.

A batch replaces rows by row id, and a correction can move a line to another year. The
index holds the year of every row id in buckets. Row ids that differ only in their last
characters share a bucket, since lines that are numbered one after another come
together; so a batch reads and writes the buckets of its own lines and the years that
these lines are in, and nothing else of the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starbuild.operators.facts import FACT_COLUMNS, FACT_PARTITION, FACT_SCHEMA, order_year
from starbuild.plans import sales_model as model
from starbuild.plans.store import Attempt, read_folders, union_path

#: The lines of every batch with the keys that they resolved to.
RESOLVED = "resolved"
RESOLVED_SCHEMA = f"load_date date, {FACT_SCHEMA}"

ROW_YEARS = "row_years"
ROW_YEARS_SCHEMA = "row_id string, year int"
BUCKETS = 64
SHARED_ENDINGS = 4


def bucket(row_id: str = "row_id") -> Column:
    """The index bucket of a row id."""
    start = F.substring(F.col(row_id), F.lit(1), F.length(row_id) - SHARED_ENDINGS)
    return F.pmod(F.xxhash64(start), F.lit(BUCKETS)).cast("int")


def write_by_date(attempt: Attempt, lines: DataFrame, dealt: bool = True) -> dict[str, str]:
    """Write resolved lines into a folder for each load date.

    ``dealt`` brings the lines of a date together first. Without it they are not shuffled,
    and every task leaves a file for each of its dates.
    """
    dated = lines.withColumn("_date", F.col("load_date").cast("string"))
    return attempt.write_partitioned(RESOLVED, dated.hint("rebalance", "_date") if dealt else dated, "_date")


def _path(spark: SparkSession, attempt: Attempt, years: dict[str, str]) -> str:
    """The readable path of the table in its year folders (an empty one when there are none)."""
    if years:
        return union_path(list(years.values()))
    return attempt.write(model.FACT_TABLE, spark.createDataFrame([], FACT_SCHEMA))


def _write_years(attempt: Attempt, rows: DataFrame) -> dict[str, str]:
    return attempt.write_partitioned(model.FACT_TABLE, rows.withColumn(FACT_PARTITION, order_year()), FACT_PARTITION)


def _write_index(attempt: Attempt, entries: DataFrame) -> dict[str, str]:
    dealt = entries.toDF("row_id", "year").withColumn("_bucket", bucket())
    return attempt.write_partitioned(ROW_YEARS, dealt.hint("rebalance", "_bucket"), "_bucket")


def write_table(spark: SparkSession, attempt: Attempt, rows: DataFrame) -> tuple[str, dict[str, dict[str, str]]]:
    """Write a whole fact table and its index; returns its path and parts."""
    years = _write_years(attempt, rows)
    path = _path(spark, attempt, years)
    table = spark.read.schema(FACT_SCHEMA).parquet(path)
    return path, {model.FACT_TABLE: years, ROW_YEARS: _write_index(attempt, table.select("row_id", order_year()))}


def replace_rows(
    spark: SparkSession, attempt: Attempt, parts: dict[str, dict[str, str]], ids: DataFrame, rows: DataFrame
) -> tuple[str, dict[str, dict[str, str]]]:
    """Take the rows with the given ids out of the fact table and add ``rows``.

    ``ids`` holds distinct row ids, those of ``rows`` among them. Returns the path of the
    new table and its parts; years and buckets without these ids keep their folders.
    """
    years, index = parts.get(model.FACT_TABLE, {}), parts.get(ROW_YEARS, {})
    own = {str(r["b"]) for r in ids.select(bucket().alias("b")).distinct().collect()}
    known = read_folders(spark, [index[b] for b in own & index.keys()], ROW_YEARS_SCHEMA)
    found = known.join(ids, "row_id", "left_semi").select("year").union(rows.select(order_year()))
    touched = {str(r["year"]) for r in found.distinct().collect()}

    kept = read_folders(spark, [years[y] for y in touched & years.keys()], FACT_SCHEMA).join(ids, "row_id", "left_anti")
    new_years = {year: folder for year, folder in years.items() if year not in touched}
    new_years |= _write_years(attempt, kept.unionByName(rows.select(*FACT_COLUMNS)))
    entries = known.join(ids, "row_id", "left_anti").union(rows.select("row_id", order_year()))
    new_index = {b: folder for b, folder in index.items() if b not in own} | _write_index(attempt, entries)
    return _path(spark, attempt, new_years), {model.FACT_TABLE: new_years, ROW_YEARS: new_index}
