"""Missed batches folded into stored tables must leave what a load of all batches in order gives."""

import datetime as dt

import pytest
from helpers import D1, D2, D3, feed
from starbuild.operators.facts import RowIdConflict
from starbuild.plans.late_batches import fold_in
from starbuild.plans.rebuild import rebuild
from starbuild.plans.store import SnapshotStore
from starbuild.plans.warehouse import LateBatchError
from starbuild.session import fresh_path

D4 = dt.date(2024, 4, 1)


def scenario(spark):
    """Late batches that rename, revert, move parents, supply a missing parent and correct lines."""
    moved = {"country": "Southland", "customer_name": "Ana R."}
    return feed(
        spark,
        [
            (D1, {}),
            (D1, {"row_id": "2", "customer_id": "C-2", "customer_name": "Bo", "city": "Beta", "postal_code": "00200"}),
            (D1, {"row_id": "3", "product_id": "P-2", "product_name": "Drill", "sub_category": "Drills", "category": None}),
            (D1, {"row_id": "8", "postal_code": None}),
            (D2, moved | {"row_id": "4"}),
            (D2, moved | {"row_id": "5", "state": "South", "city": "Gamma", "postal_code": "00300"}),
            (D2, moved | {"row_id": "3", "product_id": "P-2", "product_name": "Drill", "sub_category": "Drills", "category": "Tools"}),
            (D2, moved | {"row_id": "2", "customer_id": "C-2", "customer_name": "Bo", "order_date": "1/5/2022", "discount": "0"}),
            (D2, moved | {"row_id": "9", "postal_code": None, "ship_mode": "Air"}),
            (D3, {"row_id": "6"}),
            (D3, {"row_id": "3", "product_id": "P-2", "product_name": "Drill", "sub_category": "Drills", "category": "Tools"}),
            (D3, {"row_id": "7", "ship_mode": "Air", "customer_id": "C-3", "segment": None}),
            (D4, {"row_id": "1", "customer_name": "Ana R.", "segment": "Corporate"}),
            (D4, {"row_id": "2", "customer_id": "C-2", "customer_name": "Bo", "city": "Beta", "postal_code": "00200", "discount": "0.4"}),
        ],
    )


def test_refused_batches_leave_the_tables(spark):
    store = SnapshotStore(spark, fresh_path(spark, "late"))
    before = rebuild(spark, store, feed(spark, [(D1, {}), (D3, {"row_id": "2"})]))
    with pytest.raises(LateBatchError, match="2024-03-01"):
        fold_in(spark, store, feed(spark, [(D3, {"row_id": "3"})]))
    with pytest.raises(RowIdConflict, match="2024-02-01"):
        fold_in(spark, store, feed(spark, [(D2, {"row_id": "3"}), (D2, {"row_id": "3", "discount": "0"})]))
    assert store.latest().seq == before.seq
