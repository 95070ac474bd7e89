"""Whitening against the plain formula on all rows of small made-up tables."""

import math
import random
from collections import defaultdict

import numpy as np
import pytest

pytest.importorskip("starbuild.llm")

from starbuild.llm.whitening import whiten_vectors

SCHEMA = "vec_id long, embedding array<float>, x int, component string"


def made_up_rows():
    """Correlated vectors, one that fills a third of the table, and entries that are no numbers."""
    draw = np.random.default_rng(4)
    mixed = draw.normal(size=(300, 6)) @ draw.normal(size=(6, 6))
    rows = [(i, [float(np.float32(c)) for c in v], 1, "clash") for i, v in enumerate(mixed)]
    rows += [(1_000 + i, rows[7][1], 1, "clash") for i in range(150)]
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [None] * 6, [1.0] * 5 + [nan], [inf] + [1.0] * 5, [-inf] + [1.0] * 5]
    rows += [(2_000 + i, v, 1, "clash") for i, v in enumerate(odd)]
    return [*rows, (None, rows[0][1], 1, "clash"), rows[3], rows[3]]


def check(rows, found, components, by_rows):
    good = [(i, v) for i, v, *_ in rows if v and all(c is not None and math.isfinite(c) for c in v)]
    x = np.array([[math.floor(64 * c) + 1_000_000 for c in v] for _, v in good])
    fit = x if by_rows else np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    got = defaultdict(list)
    for row in found:
        got[row["vec_id"], row["component"]].append(row)
    assert len(found) == len(good) * components
    for c in range(1, components + 1):
        ours, want = [], []
        for (i, _), own in zip(good, x):
            row = got[i, c].pop()
            assert row["n"] == n and int(row["deviation"]) == sum((n * int(a) - int(s)) ** 2 for a, s in zip(own, sums))
            assert math.isclose(row["explained"], values[-c] / values.sum(), rel_tol=1e-9)
            assert row["identity_error"] < 1e-9
            ours.append(row["whitened"])
            want.append((own - sums / n) @ vectors[:, -c] / math.sqrt(values[-c]))
        assert np.allclose(ours, want) or np.allclose(ours, np.negative(want))


@pytest.mark.parametrize("by_rows", [True, False])
def test_whitened_vectors_follow_the_formula(spark, by_rows):
    rows = made_up_rows()
    # equal vectors have equal results, so rows with one identifier can be told apart by their vector alone
    rows = [row for row in rows if row[0] is not None]
    found = whiten_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3), components=4, by_rows=by_rows).collect()
    check(rows, found, 4, by_rows)


def test_null_identifiers_stay(spark):
    found = whiten_vectors(spark.createDataFrame(made_up_rows(), SCHEMA), components=99)
    assert found.where("vec_id is null").count() == 6 and found.where("vec_id = 3").count() == 18


def test_tables_without_variance_have_no_components(spark):
    equal = [(i, [1.0, 2.0], 1, "") for i in range(5)]
    assert whiten_vectors(spark.createDataFrame(equal, SCHEMA)).collect() == []
    assert whiten_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
    flat = [(i, [float(i), 2.0 * i, 5.0], 1, "") for i in range(9)]
    assert {row["component"] for row in whiten_vectors(spark.createDataFrame(flat, SCHEMA)).collect()} == {1}


def test_deviations_beyond_64_bits_are_exact(spark):
    rows = [(i, [float(random.Random(i).randint(-(1 << 24), 1 << 24)) * 4, 0.0], 1, "") for i in range(40)]
    found = whiten_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    check(rows, found, 1, True)
    assert max(int(row["deviation"]) for row in found) > 1 << 63


def test_vectors_of_different_lengths_are_refused(spark):
    rows = [(1, [1.0, 2.0], 1, ""), (2, [1.0], 1, "")]
    with pytest.raises(ValueError, match="from 1 to 2 entries"):
        whiten_vectors(spark.createDataFrame(rows, SCHEMA))
