"""Reading the corpus tables and cutting lineage through written tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starbuild.session import fresh_path


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def written(frame: DataFrame, name: str) -> DataFrame:
    """``frame`` written once to the shared working folder and read back.

    Later steps start from the files, so a lost executor costs them no more than
    their own tasks.
    """
    spark = frame.sparkSession
    path = fresh_path(spark, name)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
