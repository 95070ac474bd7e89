"""Audits of batches that lack members or lines, and of rows that come too late."""

import pytest

from helpers import D1, D2, D3, feed
from starbuild.plans import feed_checks
from starbuild.plans.store import SnapshotStore
from starbuild.session import fresh_path
from starbuild.streaming.batches import LateRowsError, apply_micro_batch


@pytest.fixture(scope="module")
def folder(spark):
    """A made-up feed whose second batch has no ship mode and no line with a row id."""
    path = fresh_path(spark, "t-audits")
    rows = [(D1, {"ship_mode": None}), (D2, {"row_id": None, "ship_mode": None})]
    feed(spark, rows).write.parquet(f"{path}/sales_feed.parquet")
    return path


def test_rules_of_a_dimension_without_members_count_zero(spark, folder):
    rules = {(r["table_name"], r["rule"]): r["violations"] for r in feed_checks.schema_conform_violations(spark, folder).collect()}
    assert rules["ship_mode", "max_length"] == 0


def test_late_and_split_load_dates_stop_the_stream(spark):
    store = SnapshotStore(spark, fresh_path(spark, "t-late"))
    first = feed(spark, [(D1, {}), (D2, {"row_id": "2"})])
    apply_micro_batch(spark, store, first, 0)
    apply_micro_batch(spark, store, first, 0)
    assert len(store.commits()) == 1
    with pytest.raises(LateRowsError, match="later micro-batch"):
        apply_micro_batch(spark, store, feed(spark, [(D2, {"row_id": "3"}), (D3, {})]), 1)
    store = SnapshotStore(spark, store.root)
    with pytest.raises(LateRowsError, match="after 2024-02-01 was published"):
        apply_micro_batch(spark, store, feed(spark, [(D1.replace(day=15), {}), (D3, {})]), 1)
    assert len(store.commits()) == 1
