"""Dimensions go whole to the sales lines, whatever size Spark guesses for them."""

import pytest

from starbuild.operators import facts as fx
from starbuild.plans.model import Model
from starbuild.plans.rebuild import rebuild
from starbuild.plans.store import SnapshotStore
from tests.helpers import D1, D2, feed


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Two feeds of made-up lines, where most lines name one product."""
    path = str(tmp_path_factory.mktemp("lookups"))
    sales = [(D1, {"row_id": str(i), "product_id": "P-2" if i == 9 else "P-1"}) for i in range(10)]
    feed(spark, sales).write.parquet(f"{path}/sales_feed.parquet")
    feed(spark, [(D2, {"row_id": "3", "sales": "12"})]).write.parquet(f"{path}/correction_feed.parquet")
    return path


def test_larger_dimensions_are_joined_by_key_with_the_same_rows(spark, tmp_path, monkeypatch):
    lines = feed(spark, [(day, {"row_id": str(i), "customer_name": f"Ana {day}"}) for day in (D1, D2) for i in range(5)])

    def facts(name):
        model = Model.of(lines, rebuild(spark, SnapshotStore(spark, str(tmp_path / name)), lines))
        return sorted(map(tuple, model.fact.collect()))

    whole = facts("whole")
    monkeypatch.setattr(fx, "WHOLE_DIMENSION", 0)
    assert facts("by_key") == whole and len(whole) == 5


def test_lines_of_all_batches_are_kept_neither_in_memory_nor_twice(spark, tmp_path, monkeypatch):
    lines = feed(spark, [(D1, {"row_id": "1"}), (D1, {"row_id": "2"}), (D1, {"row_id": "2"}), (D2, {"row_id": "1", "order_date": "1/5/2022"})])

    def refuse(*_):
        raise AssertionError("the build kept a table in memory")

    monkeypatch.setattr(type(lines), "persist", refuse)
    model = Model.of(lines, rebuild(spark, SnapshotStore(spark, str(tmp_path)), lines))
    assert {(r.row_id, r.order_date_key) for r in model.fact.collect()} == {("1", 20220105), ("2", 20210307)}
    assert sorted((str(r.load_date), r.row_id) for r in model.resolved_lines().collect()) == [(str(D1), "1"), (str(D1), "2"), (str(D2), "1")]
