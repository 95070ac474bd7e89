"""Versioning rules, checked on small made-up feeds with both load paths.

Every scenario is loaded batch by batch (the per-batch loader) and all at once
(the one-pass rebuild); both must give the expected versions.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from helpers import D1, D2, D3, feed
from starbuild.plans import sales_model as sm
from starbuild.plans.rebuild import BatchFailed, rebuild
from starbuild.plans.store import SnapshotStore
from starbuild.plans.warehouse import load_batch
from starbuild.session import fresh_path

END = dt.date(9999, 12, 31)


def load_both(spark, df, audits=False):
    bulk = rebuild(spark, SnapshotStore(spark, fresh_path(spark, "t-bulk")), df)
    store = SnapshotStore(spark, fresh_path(spark, "t-loop"))
    loop = None
    for d in sorted({r["load_date"] for r in df.select("load_date").distinct().collect()}):
        loop = load_batch(spark, store, df.where(F.col("load_date") == d), d, audits=audits)
    return bulk, loop


def versions(spark, snap, name, cols):
    t = spark.read.parquet(snap.tables[name])
    return sorted(tuple(r) for r in t.select(*cols, "eff_start_date", "eff_end_date", "is_current").collect())


def both_versions(spark, df, name, cols):
    bulk, loop = load_both(spark, df)
    a, b = versions(spark, bulk, name, cols), versions(spark, loop, name, cols)
    assert a == b
    return a, bulk, loop


def test_rename_closes_old_version_on_load_date(spark):
    df = feed(spark, [(D1, {}), (D2, {"row_id": "2", "customer_name": "Ana Ruiz-Lopez"})])
    got, _, _ = both_versions(spark, df, "customer", ["customer_id", "customer_name"])
    assert got == [("C-1", "Ana Ruiz", D1, D2, False), ("C-1", "Ana Ruiz-Lopez", D2, END, True)]


def test_absent_member_stays_current_and_revert_adds_version(spark):
    df = feed(
        spark,
        [
            (D1, {}),
            (D1, {"row_id": "9", "customer_id": "C-2", "customer_name": "Bo"}),
            (D2, {"row_id": "2", "customer_name": "B"}),
            (D3, {"row_id": "3", "customer_name": "Ana Ruiz"}),
        ],
    )
    got, _, _ = both_versions(spark, df, "customer", ["customer_id", "customer_name"])
    assert got == [
        ("C-1", "Ana Ruiz", D1, D2, False),
        ("C-1", "Ana Ruiz", D3, END, True),
        ("C-1", "B", D2, D3, False),
        ("C-2", "Bo", D1, END, True),
    ]


def test_parent_change_cascades_only_to_children_in_batch(spark):
    df = feed(
        spark,
        [
            (D1, {}),
            (D1, {"row_id": "5", "state": "West", "city": "Beta", "postal_code": "00200"}),
            (D2, {"row_id": "2", "country": "Southland"}),
        ],
    )
    bulk, loop = load_both(spark, df, audits=True)
    counts = spark.read.parquet(*loop.audits["table_counts"]).where(F.col("table_name") == "state").first()
    assert (counts["total_rows"], counts["current_rows"]) == (3, 2)
    for snap in (bulk, loop):
        st = spark.read.parquet(snap.tables["state"])
        rg = spark.read.parquet(snap.tables["region"]).select("region_key", F.col("is_current").alias("rc"))
        rows = sorted(tuple(r) for r in st.join(rg, "region_key").select("state_name", "is_current", "rc").collect())
        assert rows == [("North", False, False), ("North", True, True), ("West", True, False)]
    assert versions(spark, bulk, "city", ["postal_code", "city_name"]) == versions(
        spark, loop, "city", ["postal_code", "city_name"]
    )


def test_null_postal_code_is_inserted_every_batch_and_drops_its_facts(spark):
    df = feed(spark, [(D1, {"postal_code": None}), (D2, {"postal_code": None, "row_id": "2"})])
    got, bulk, loop = both_versions(spark, df, "city", ["postal_code", "city_name"])
    assert got == [(None, "Alpha", D1, END, True), (None, "Alpha", D2, END, True)]
    for snap in (bulk, loop):
        assert spark.read.parquet(snap.tables["fact_sales"]).count() == 0


def test_shared_postal_code_keeps_both_cities_and_resolves_each_fact_once(spark):
    df = feed(spark, [(D1, {}), (D1, {"row_id": "2", "city": "Gamma"})])
    got, bulk, loop = both_versions(spark, df, "city", ["postal_code", "city_name"])
    assert [g[:2] + g[4:] for g in got] == [("00100", "Alpha", True), ("00100", "Gamma", True)]
    for snap in (bulk, loop):
        assert spark.read.parquet(snap.tables["fact_sales"]).count() == 2


def test_two_variants_in_one_batch_fail_the_fact_upsert(spark):
    df = feed(spark, [(D1, {}), (D1, {"row_id": "2", "product_name": "Saw v2"})])
    with pytest.raises(BatchFailed) as err:
        rebuild(spark, SnapshotStore(spark, fresh_path(spark, "t-conflict")), df)
    assert err.value.load_date == D1 and err.value.published is None
    store = SnapshotStore(spark, fresh_path(spark, "t-conflict-loop"))
    with pytest.raises(Exception):
        load_batch(spark, store, df, D1)
    assert store.latest().seq == 0


def test_typing_rounds_quantity_and_reads_short_dates(spark):
    df = feed(spark, [(D1, {})])
    bulk, _ = load_both(spark, df)
    row = spark.read.parquet(bulk.tables["fact_sales"]).first()
    assert row["order_date_key"] == 20210307 and row["ship_date_key"] == 20210309
    assert row["quantity"] == 3
    assert row["discount_amount"] == 10.5 * 0.2 and row["revenue"] == 10.5 * (1 - 0.2)


def test_bad_date_fails_and_keeps_previous_snapshot(spark):
    df = feed(spark, [(D1, {}), (D2, {"row_id": "2", "order_date": "02/30/2021"})])
    store = SnapshotStore(spark, fresh_path(spark, "t-bad"))
    with pytest.raises(BatchFailed) as err:
        rebuild(spark, store, df)
    assert err.value.load_date == D2
    assert store.latest().load_date == D1
    loop = SnapshotStore(spark, fresh_path(spark, "t-bad-loop"))
    load_batch(spark, loop, df.where(F.col("load_date") == D1), D1)
    with pytest.raises(Exception):
        load_batch(spark, loop, df.where(F.col("load_date") == D2), D2)
    assert loop.latest().load_date == D1


def test_null_customer_name_breaks_column_rule(spark):
    df = feed(spark, [(D1, {"customer_name": None})])
    with pytest.raises(BatchFailed):
        rebuild(spark, SnapshotStore(spark, fresh_path(spark, "t-null")), df)


def test_out_of_calendar_dates_and_text_row_ids(spark):
    df = feed(
        spark,
        [
            (D1, {"order_date": "12/31/2019", "ship_date": "01/02/2020"}),
            (D1, {"row_id": "01"}),
            (D1, {"row_id": "1 "}),
            (D1, {"row_id": None, "customer_id": "C-9", "segment": "   "}),
        ],
    )
    bulk, loop = load_both(spark, df)
    for snap in (bulk, loop):
        facts = sorted(r["row_id"] for r in spark.read.parquet(snap.tables["fact_sales"]).collect())
        assert facts == ["01", "1"]
        segs = sorted(r["segment_name"] for r in spark.read.parquet(snap.tables["segment"]).collect())
        assert segs == ["", "Retail"]


def test_identical_repeats_collapse_and_replay_changes_nothing(spark):
    df = feed(spark, [(D1, {}), (D1, {}), (D2, {})])
    bulk, loop = load_both(spark, df)
    for snap in (bulk, loop):
        assert spark.read.parquet(snap.tables["fact_sales"]).count() == 1
        for d in sm.DIMENSIONS:
            t = spark.read.parquet(snap.tables[d.name])
            assert t.count() == t.where("is_current").count() == 1


def test_correction_moving_a_line_to_another_year_leaves_one_row(spark):
    df = feed(
        spark,
        [
            (D1, {"order_date": "12/30/2021", "ship_date": "12/31/2021"}),
            (D1, {"row_id": "7", "order_date": "6/1/2021", "ship_date": "6/2/2021"}),
            (D2, {"order_date": "1/2/2022", "ship_date": "1/3/2022", "discount": "0.3"}),
        ],
    )
    bulk, loop = load_both(spark, df)
    for snap in (bulk, loop):
        rows = sorted(
            (r["row_id"], r["order_date_key"], r["discount"])
            for r in spark.read.parquet(snap.tables["fact_sales"]).collect()
        )
        assert rows == [("1", 20220102, 0.3), ("7", 20210601, 0.2)]
    assert sorted(loop.parts["fact_sales"]) == ["2021", "2022"]
