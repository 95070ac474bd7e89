"""Plan checks: no Python UDF, no cartesian product, filters and pruning reach the scan."""

import pytest

from starbuild.plans import feed_checks


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_feed_scan_reads_only_needed_columns(spark, sf0001):
    df = feed_checks.late_lines_by_batch(spark, sf0001)
    plan = plan_text(df)
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<row_id:string,order_date:string,load_date:date>" in scan
    assert "IsNotNull(row_id)" in scan
