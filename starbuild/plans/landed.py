"""Landed rows and the dimension members staged from them, stored with every load.

They let later loads recompute any part of the history without the original files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starbuild.operators.specs import DimensionSpec
from starbuild.operators.staging import FEED_COLUMNS, all_members, members_of
from starbuild.plans import sales_model as model
from starbuild.plans.store import Attempt, read_folders

LANDING = "landing"
LANDING_SCHEMA = "load_date date, " + ", ".join(f"{c} string" for c in FEED_COLUMNS)
MEMBERS = "members"
MEMBERS_SCHEMA = "load_date date, " + ", ".join(f"m{i} string" for i in range(max(len(d.members) for d in model.DIMENSIONS)))

Parts = dict[str, dict[str, str]]


def land(attempt: Attempt, feed: DataFrame) -> Parts:
    """Write landed rows and, in one pass over them, the members of all dimensions; returns the new folders."""
    path = attempt.write(LANDING, feed.select("load_date", *FEED_COLUMNS))
    rows = attempt.spark.read.schema(LANDING_SCHEMA).parquet(path)
    members = attempt.write_partitioned(MEMBERS, all_members(rows, model.DIMENSIONS, ["load_date"]), "dimension")
    return {LANDING: {attempt.id: path}, MEMBERS: {f"{attempt.id}/{name}": folder for name, folder in members.items()}}


def landed_rows(spark: SparkSession, parts: Parts) -> DataFrame:
    return read_folders(spark, parts.get(LANDING, {}).values(), LANDING_SCHEMA)


def staged_members(spark: SparkSession, parts: Parts, spec: DimensionSpec) -> DataFrame:
    """``load_date`` and the distinct members of a dimension in each batch."""
    folders = [folder for name, folder in parts.get(MEMBERS, {}).items() if name.endswith(f"/{spec.name}")]
    return members_of(read_folders(spark, folders, MEMBERS_SCHEMA), spec, ["load_date"])


def joined(*all_parts: Parts) -> Parts:
    """The folders of several loads together; later ones replace those of the same name."""
    out: Parts = {}
    for parts in all_parts:
        for table, folders in parts.items():
            out[table] = out.get(table, {}) | folders
    return out
