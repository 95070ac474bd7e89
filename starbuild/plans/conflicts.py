"""Batches that hold two variants of one dimension key.

By default all variants load and become current together. A load that refuses them
checks each batch before any table changes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starbuild.operators.facts import union_all
from starbuild.operators.staging import members
from starbuild.plans import sales_model as model

#: City is left out, as towns share postal codes.
ONE_MEMBER_PER_KEY = ("region", "state", "subcategory", "product", "customer")
NAMED_KEYS = 20


class MemberConflict(RuntimeError):
    """A batch holds several variants of a dimension key and the load refuses them."""


def conflicting_members(feed: DataFrame) -> DataFrame:
    """``load_date``, ``dimension``, ``natural_key`` and ``variants`` of keys with two or more distinct members in a batch."""
    frames = []
    for name in ONE_MEMBER_PER_KEY:
        spec = model.DIMENSION_BY_NAME[name]
        staged = members(feed, spec, by=["load_date"]).where(F.col(spec.natural_key).isNotNull())
        counts = staged.groupBy("load_date", F.col(spec.natural_key).alias("natural_key")).agg(F.count(F.lit(1)).alias("variants"))
        frames.append(counts.where("variants > 1").select("load_date", F.lit(name).alias("dimension"), "natural_key", "variants"))
    return union_all(frames)


def first_conflict(feed: DataFrame) -> tuple[dt.date, str] | None:
    """The earliest batch with conflicting members, and a text that names the first of its keys."""
    per_batch = conflicting_members(feed).groupBy("load_date").agg(F.count(F.lit(1)).alias("n"))
    worst = per_batch.orderBy("load_date").first()
    if worst is None:
        return None
    own = conflicting_members(feed.where(F.col("load_date") == F.lit(worst["load_date"])))
    keys = own.orderBy("dimension", "natural_key").limit(NAMED_KEYS).collect()
    named = ", ".join(f"{k['dimension']} {k['natural_key']} ({k['variants']} variants)" for k in keys)
    return worst["load_date"], f"{worst['n']} keys with several variants: {named}"
