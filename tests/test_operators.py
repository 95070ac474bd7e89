"""Small operator checks on made-up rows."""

import pytest
from pyspark.sql import functions as F

from starbuild.functions.typing import to_double, try_rounded_long, us_date
from starbuild.operators.conform import rule_violations
from starbuild.operators.facts import FACT_SCHEMA, fact_summary, upsert, upsert_changes
from starbuild.operators.history import counts_after_each_batch
from starbuild.operators.keys import assign_surrogate_keys
from starbuild.operators.staging import unreadable_values
from helpers import D1, D2, D3, feed


def test_empty_fact_summary_has_zero_rows_and_nulls(spark):
    row = fact_summary(spark.createDataFrame([], FACT_SCHEMA)).first()
    assert row["fact_rows"] == 0
    assert row["total_revenue"] is None and row["total_profit"] is None
    assert row["min_order_date_key"] is None and row["max_order_date_key"] is None


def test_length_and_not_null_rules_count_offenders(spark):
    # made-up names: one of 201 characters, one NULL, one fine
    df = spark.createDataFrame([("x" * 201,), (None,), ("Ana",)], "customer_name string")
    got = {(r["column_name"], r["rule"]): r["violations"] for r in rule_violations(df, "customer", {"customer_name": 200}, ("customer_name",)).collect()}
    assert got == {("customer_name", "max_length"): 1, ("customer_name", "not_null"): 1}


def test_upsert_replaces_matched_rows_whole_and_counts_changes(spark):
    cols = "row_id string, v long"
    target = spark.createDataFrame([("1", 1), ("2", 2)], cols)
    source = spark.createDataFrame([("2", 20), ("3", 3), ("1", 1)], cols)
    assert sorted(tuple(r) for r in upsert(target, source).collect()) == [("1", 1), ("2", 20), ("3", 3)]
    c = upsert_changes(target, source).first()
    assert (c["inserted_rows"], c["updated_rows"], c["unchanged_rows"]) == (1, 1, 1)


def test_counts_after_each_batch_follow_validity(spark):
    import datetime as dt

    end = dt.date(9999, 12, 31)
    hist = spark.createDataFrame(
        [(D1, D2, False), (D2, end, True), (D1, end, True), (D3, end, True)],
        "eff_start_date date, eff_end_date date, is_current boolean",
    )
    dates = spark.createDataFrame([(D1,), (D2,), (D3,)], "load_date date")
    got = {r["load_date"]: (r["total_rows"], r["current_rows"]) for r in counts_after_each_batch(hist, dates).collect()}
    assert got == {D1: (2, 2), D2: (3, 2), D3: (4, 3)}


def test_only_plain_dates_and_decimal_numbers_are_read(spark):
    # made-up values that a lenient parser would read
    bad = {"sales": "10d", "profit": "0x1p3", "discount": "1,000", "order_date": "003/7/2021", "ship_date": "2/30/2021"}
    good = {"sales": " -1.5e2 ", "profit": "+.5", "discount": "NaN", "quantity": "5.", "ship_date": "12/31/2021"}
    rows = unreadable_values(feed(spark, [(D1, bad), (D1, good)])).collect()
    assert {r["column_name"]: r["value"] for r in rows} == bad
    text = spark.createDataFrame([("10d",), ("003/7/2021",)], "t string")
    for typed in (to_double, us_date):
        with pytest.raises(Exception, match="unreadable value: "):
            text.select(typed("t")).collect()


def test_quantities_beyond_whole_numbers_are_unreadable(spark):
    text = spark.createDataFrame([("NaN",), ("1e30",), ("2.5",), (None,)], "t string")
    assert [r[0] for r in text.select(try_rounded_long("t")).collect()] == [None, None, 3, None]


def test_surrogate_keys_do_not_depend_on_partitioning(spark):
    rows = spark.range(500).select(F.hash("id").alias("name"))
    for parts in (1, 7):
        keyed, top = assign_surrogate_keys(rows.repartition(parts), "key", 10, ["name"])
        found = [(r["key"], r["name"]) for r in keyed.orderBy("key").collect()]
        assert top == 510
        assert found == list(enumerate(sorted(r["name"] for r in rows.collect()), start=11))
