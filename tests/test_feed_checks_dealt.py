"""Checks that compare whole rows deal them by value first, so that a task holds no more than its share."""

import pytest
from helpers import D1, D2, feed

from starbuild.plans import feed_checks
from starbuild.session import fresh_path


@pytest.mark.parametrize(
    "check, expected",
    [
        (feed_checks.repeated_lines, [(D1, 2, 1, 1), (D2, 1, 1, 0)]),
        (feed_checks.resent_lines, [(D1, 1, 0, 0), (D2, 1, 1, 1)]),
        (feed_checks.row_id_conflicts, []),
    ],
)
def test_rows_are_dealt_before_they_are_compared(spark, check, expected):
    # made-up lines: one comes twice in its batch and again, corrected, in the next
    folder = fresh_path(spark, "feed")
    feed(spark, [(D1, {}), (D1, {}), (D2, {"sales": "11"})]).write.parquet(f"{folder}/sales_feed.parquet")
    found = check(spark, folder)
    assert sorted(tuple(row) for row in found.collect()) == expected
    plan = found._jdf.queryExecution().sparkPlan().toString()
    first = plan[plan.rindex("HashAggregate") :]
    assert "RepartitionByExpression" in first or "REPARTITION_BY_COL" in first
