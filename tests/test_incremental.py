"""Jobs that apply the newest batch onto stored snapshots must equal the full load."""

from starbuild.plans import incremental


def sizes(df):
    return {r["table_name"]: (r["total_rows"], r["current_rows"]) for r in df.collect()}


def test_replay_of_last_batch_changes_only_churning_rows(spark, sf0001):
    rows = {r["table_name"]: r for r in incremental.replay_last_batch(spark, sf0001).collect()}
    for name in ("country", "category", "segment", "ship_mode"):
        assert rows[name]["rows_before"] == rows[name]["rows_after"] and rows[name]["versions_closed"] == 0
    fact = rows["fact_sales"]
    assert fact["rows_before"] == fact["rows_after"]
    for r in rows.values():
        assert r["rows_after"] - r["rows_before"] >= r["versions_closed"] >= 0
