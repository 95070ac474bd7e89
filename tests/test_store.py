"""Publishing, order of batches, resuming and loading from files."""

import csv
import time

import pytest
from helpers import D1, D2, D3, feed
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from starbuild.operators.facts import RowIdConflict
from starbuild.plans.conflicts import MemberConflict
from starbuild.plans.incremental import load_two_at_once
from starbuild.plans.rebuild import BatchFailed, rebuild
from starbuild.plans.retention import load_keeping_newest
from starbuild.plans.store import OPEN_FILES, AlreadyPublished, Snapshot, SnapshotStore, setting, write_folders
from starbuild.plans.warehouse import LateBatchError, StopRequested, load_all, load_batch, table_counts
from starbuild.session import fresh_path, list_names, read_text, write_text


@pytest.fixture
def store(spark):
    return SnapshotStore(spark, fresh_path(spark, "store"))


def day(frame, date):
    return frame.where(F.col("load_date") == F.lit(date))


def test_text_is_complete_or_absent(spark):
    path = fresh_path(spark, "note")
    assert write_text(spark, f"{path}/a", "one")
    assert not write_text(spark, f"{path}/a", "two")
    assert read_text(spark, f"{path}/a") == "one"
    assert write_text(spark, f"{path}/a", "three", overwrite=True)
    assert read_text(spark, f"{path}/a") == "three"
    assert list_names(spark, path) == ["a"]


def test_second_writer_of_a_snapshot_is_told(store):
    store.publish(Snapshot(seq=1, load_date=D1))
    with pytest.raises(AlreadyPublished):
        store.publish(Snapshot(seq=1, load_date=D2))
    assert store.latest().load_date == D1


def test_batches_apply_once_and_in_order(spark, store):
    rows = feed(spark, [(D1, {}), (D3, {"row_id": "2", "customer_name": "Ana R."})])
    rebuild(spark, store, rows)
    assert load_all(spark, store, rows) == []
    late = feed(spark, [(D2, {"row_id": "3"})])
    with pytest.raises(LateBatchError):
        load_all(spark, store, rows.unionByName(late))
    assert store.latest().load_date == D3


def test_resume_refuses_another_base(spark, store):
    rows = feed(spark, [(D1, {}), (D2, {"row_id": "2"}), (D3, {"row_id": "3"})])
    with pytest.raises(StopRequested):
        load_batch(spark, store, day(rows, D3), D3, stop_after="country", audits=False)
    load_batch(spark, store, day(rows, D1), D1, audits=False)
    with pytest.raises(RuntimeError, match="another batch was published"):
        load_batch(spark, store, day(rows, D3), D3, from_step="region", audits=False)


def test_variants_of_a_key_fail_only_a_strict_load(spark, store):
    rows = feed(spark, [(D1, {}), (D2, {"row_id": "2"}), (D2, {"row_id": "3", "product_name": "Saw XL"})])
    with pytest.raises(BatchFailed, match="product P-1") as failed:
        rebuild(spark, store, rows, refuse_variants=True)
    assert failed.value.load_date == D2 and store.latest().load_date == D1
    with pytest.raises(MemberConflict):
        load_batch(spark, store, day(rows, D2), D2, refuse_variants=True, audits=False)
    assert store.latest().load_date == D1


def test_of_two_loads_at_once_one_is_refused_and_none_is_lost(spark):
    rows = feed(spark, [(D1, {}), (D2, {"row_id": "2"}), (D3, {"row_id": "3", "customer_name": "Ana R."})])
    found = load_two_at_once(spark, rows).orderBy("attempt").collect()
    assert [tuple(r)[:4] for r in found] == [(1, D2, True, 2), (2, D3, False, 2), (3, D3, True, 3)]


def test_outdated_rebuild_is_refused(spark, store):
    rows = feed(spark, [(D1, {})])
    stale = store.latest()
    rebuild(spark, store, rows)
    with pytest.raises(AlreadyPublished, match="2024-02-01"):
        load_batch(spark, store, feed(spark, [(D2, {"row_id": "2"})]), D2, base=stale, audits=False)


def test_only_the_newest_states_keep_their_files(spark, store):
    # made-up batches; the one of D3 fails late, as it holds two lines of one row id
    later = {"row_id": "2", "order_date": "3/7/2022", "ship_date": "3/9/2022"}
    rows = feed(spark, [(D1, {}), (D2, later), (D3, {"sales": "1"}), (D3, {"sales": "2"})])
    rebuild(spark, store, day(rows, D1))
    load_batch(spark, store, day(rows, D2), D2, audits=False)
    with pytest.raises(RowIdConflict):
        load_batch(spark, store, day(rows, D3), D3, audits=False)
    assert any(name.startswith(D3.isoformat()) for name in list_names(spark, f"{store.root}/attempts"))
    # another store object owns none of these files
    assert SnapshotStore(spark, store.root).keep_newest(1) == []
    assert store.keep_newest(2) != []
    assert [snap.load_date for snap in store.commits()] == [D1, D2]
    before = table_counts(spark, store.latest().tables, D2).collect()
    assert store.keep_newest(1) != [] and store.keep_newest(1) == []
    assert [snap.load_date for snap in store.commits()] == [D2]
    assert table_counts(spark, store.latest().tables, D2).collect() == before
    assert not any(name.startswith(D3.isoformat()) for name in list_names(spark, f"{store.root}/attempts"))
    # every kept folder is complete: the next batch builds on it
    again = load_batch(spark, store, day(rows, D3).withColumn("sales", F.lit("3")), D3, audits=False)
    assert spark.read.parquet(again.tables["fact_sales"]).count() == 2


def test_loading_with_retention_reports_what_stays_readable(spark):
    dates = [D1, D2, D3]
    rows = feed(spark, [(date, {"row_id": str(n)}) for n, date in enumerate(dates)])
    found = load_keeping_newest(spark, rows, keep=1).where("table_name = 'fact_sales'").orderBy("load_date").collect()
    assert [(r["load_date"], r["readable"], r["total_rows"]) for r in found] == [(D1, False, None), (D2, False, None), (D3, True, 3)]


def test_folders_are_written_without_sorting_first(spark, tmp_path, monkeypatch):
    name, seen = "spark.sql.maxConcurrentOutputFileWriters", []
    before, write = spark.conf.get(name, None), DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda *args: seen.append(spark.conf.get(name)) or write(*args))
    # more values than a task keeps files open for, and rows without a value
    rows = spark.range(1_000).selectExpr("id", "nullif(id % 100, 7) AS value").coalesce(1)
    write_folders(rows, f"{tmp_path}/rows", ["value"])
    assert seen == [str(OPEN_FILES)]
    assert spark.conf.get(name, None) == before
    found = spark.read.parquet(f"{tmp_path}/rows").select("id", "value").collect()
    assert sorted((r["id"], r["value"]) for r in found) == [(i, None if i % 100 == 7 else i % 100) for i in range(1_000)]


def test_setting_lasts_as_long_as_one_of_its_users(spark):
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name, None)
    with setting(spark, name, "7"):
        with setting(spark, name, "7"):
            pass
        assert spark.conf.get(name) == "7"
    assert spark.conf.get(name, None) == before
