"""Document operators against brute force on small made-up tables with odd rows."""

import hashlib
import itertools
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

pytest.importorskip("starbuild.llm")

from pyspark.sql import functions as F

from starbuild.llm.exact_dedup import find_exact_duplicates
from starbuild.llm.mixing import fit_rates, mix_documents, train_domains, word_shares
from starbuild.llm.ngram_join import find_near_duplicates
from starbuild.llm.quality import score_quality, train_quality
from starbuild.llm.sharding import minimax_cuts, shard_documents, shard_of_bucket

SCHEMA = "doc_id long, text string, lang string, keep_id string, size int"


def sentence(start, n):
    return " ".join(f"w{(start * 7919 + i * i) % 997}" for i in range(n))


def documents():
    """Made-up texts: near copies, exact copies, short, empty and null ones, a long one, and clashing columns."""
    base = sentence(1, 120)
    near = [base.replace(" w", f" x{i} w", 1) for i in range(4)]
    texts = [base, *near, base, base, sentence(2, 60), "one two", "One  two\n", "", None, "\t ", sentence(3, 30_000)]
    texts += [" ".join(base.split()[:100]) + " " + sentence(50 + i, 12) for i in range(5)]
    texts += [sentence(9, 40) + " " + sentence(i, 40) for i in range(20, 30)]
    return [(i * 3 % 101, text, "en", "clash", 1) for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(documents(), SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_duplicates_name_keeper_size_and_digest(docs):
    rows = documents()
    for keep, best in (("smallest", min), ("largest", max)):
        found = {r["doc_id"]: r for r in find_exact_duplicates(docs, keep).collect()}
        assert len(found) == len(rows)
        for doc_id, text, *_ in rows:
            group = [i for i, other, *_ in rows if (other or "") == (text or "")]
            digest = hashlib.sha256((text or "").encode()).hexdigest()
            row = found[doc_id]
            assert (row["keep_id"], row["group_size"], row["text_sha256"]) == (best(group), len(group), digest)
            assert row["kept"] == (doc_id == best(group))


def test_a_text_that_fills_many_partitions_is_one_group(spark):
    rows = spark.range(4_000).select(F.col("id").alias("doc_id"), F.lit("the same text").alias("text"))
    found = find_exact_duplicates(rows.repartition(7))
    assert found.where("kept").count() == 1
    assert [r["group_size"] for r in found.select("group_size").distinct().collect()] == [4_000]


def test_repeated_rows_keep_one(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (None, "b")], "doc_id long, text string")
    found = find_exact_duplicates(rows).collect()
    assert len(found) == 4
    assert sorted((r["keep_id"] or 0, r["kept"]) for r in found) == [(0, True), (1, False), (1, False), (1, True)]


def near_groups(rows, size=5, percent=75):
    sets = {}
    for doc_id, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text.lower()) if text else []
        runs = {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} or ({tuple(words)} if words else set())
        sets[doc_id] = runs
    group = {i: i for i in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        common = len(sets[a] & sets[b])
        if common and 100 * common >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def test_near_duplicates_equal_all_pairs(docs):
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in find_near_duplicates(docs).collect()}
    assert found == near_groups(documents())
    assert len({component for _, component in found.values()}) < len(found) - 5


def test_near_duplicates_with_missing_and_repeated_identifiers(spark):
    base, other = sentence(1, 80), sentence(900, 80)
    near, near_other = base.replace(" w", " x w", 1), other.replace(" w", " y w", 1)
    # one identifier for four different texts, a repeated row, and rows without identifier
    rows = [(7, base), (7, other), (7, other), (8, near), (9, near_other), (7, sentence(2_000, 80)), (None, base), (None, None)]
    found = find_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)).collect()
    groups = sorted((r["doc_id"], r["component_id"]) for r in found if r["doc_id"] is not None)
    assert groups == [(7, 7)] * 4 + [(8, 7), (9, 7)]
    assert [r["component_id"] for r in found if r["doc_id"] is None] == [None, None]
    nameless = spark.createDataFrame([(None, base), (None, near)], "doc_id long, text string").coalesce(1)
    assert [r["component_id"] for r in find_near_duplicates(nameless).collect()] == [None, None]


def test_long_words_of_two_letters_are_told_apart(spark):
    # made-up words: each half of one repeats the half before with its two letters swapped
    one, other = ("".join("ab"[(place.bit_count() + first) % 2] for place in range(2_048)) for first in (0, 1))
    rows = [(1, one), (2, other), (3, one)]
    found = find_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == {1: 1, 2: 2, 3: 1}


def test_shards_hold_all_documents_once(docs):
    rows = shard_documents(docs, shards=4).collect()
    assert len(rows) == len(documents())
    texts = {i: text or "" for i, text, *_ in documents()}
    for row in rows:
        text = texts[row["doc_id"]].encode()
        assert (row["size"], row["text_crc32"]) == (len(text) + 1, zlib.crc32(text))
    for shard in {r["shard"] for r in rows}:
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    homes = {}
    for row in rows:
        assert homes.setdefault(texts[row["doc_id"]], row["shard"]) == row["shard"]


def test_cuts_are_minimax():
    sizes = [7, 2, 5, 10, 8, 1, 4]
    for shards in range(1, 8):
        cuts = [*minimax_cuts(sizes, shards), len(sizes)]
        largest = max(sum(sizes[a:b]) for a, b in itertools.pairwise(cuts))
        splits = itertools.chain.from_iterable(itertools.combinations(range(1, 7), k) for k in range(shards))
        best = min(max(sum(sizes[a:b]) for a, b in itertools.pairwise([0, *s, 7])) for s in splits)
        assert len(cuts) - 1 <= shards and largest == best


def test_an_oversized_group_leaves_the_other_shards_even():
    sizes = {0: 5_000} | {bucket: 10 for bucket in range(1, 1_001)}
    placed = shard_of_bucket(sizes, 16)
    totals = [sum(sizes[b] for b in placed if placed[b] == shard) for shard in range(16)]
    assert max(totals) == 5_000
    assert min(totals) >= 600


def test_quality_of_held_out_texts(spark):
    # made-up good and bad texts: prose, and the same word over and over
    texts = [(i, sentence(i, 80) + "." if i % 5 else "buy!! " * 60) for i in range(400)]
    docs = spark.createDataFrame([*texts, (1_000, None), (1_001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 > 0)) for i in range(0, 400, 2)], "doc_id long, quality int")
    scored = score_quality(docs, train_quality(docs, labels))
    score = {r["doc_id"]: r["score"] for r in scored.collect()}
    odd = range(1, 400, 2)
    assert sum((score[i] >= 0.5) == (i % 5 > 0) for i in odd) >= 0.95 * len(odd)
    assert score[1_000] == score[1_001]


def test_rates_bring_domains_to_their_targets(spark):
    rows = [(i, 100, [1.0, 0.0] if i < 80 else [0.1, 0.9]) for i in range(100)]
    members = spark.createDataFrame(rows, "doc_id long, n_tokens long, posteriors array<double>")
    for least in (0.0, 1.0):
        found = fit_rates(members, {"a": 0.5, "b": 0.5}, least=least, tokens=20_000).collect()
        totals = [sum(r["n_tokens"] * r["rate"] * r["posteriors"][d] for r in found) for d in (0, 1)]
        assert abs(totals[0] / sum(totals) - 0.5) < 0.01
        assert min(r["rate"] for r in found) >= least


def test_targets_out_of_reach_are_told(spark):
    members = spark.createDataFrame([(i, 10, [0.5, 0.5]) for i in range(9)], "doc_id long, n_tokens long, posteriors array<double>")
    found = fit_rates(members, {"a": 0.9, "b": 0.1}, least=1.0).collect()
    assert {(r["rate"], r["on_target"]) for r in found} == {(1.0, False)}
    assert fit_rates(members, {"a": 0.5, "b": 0.5}, least=1.0).where("on_target").count() == 9


def test_rates_equal_a_plain_fit(spark):
    # made-up posteriors, from clear to undecided; every document is used at least once
    draw = np.random.default_rng(5)
    posteriors, tokens = draw.dirichlet([0.3] * 3, 300), draw.integers(1, 2_000, 300)
    rows = [(i, int(n), p.tolist()) for i, (n, p) in enumerate(zip(tokens, posteriors))]
    members = spark.createDataFrame(rows, "doc_id long, n_tokens long, posteriors array<double>")
    weights, total = {"a": 0.5, "b": 0.3, "c": 0.2}, 3.0 * tokens.sum()
    found = fit_rates(members, weights, least=1.0, tokens=total).orderBy("doc_id").collect()
    rate = np.array([r["rate"] for r in found])
    assert all(r["on_target"] for r in found) and rate.min() >= 1.0
    target = total * np.array(list(weights.values()))
    assert np.abs((tokens * rate) @ posteriors - target).max() <= 1e-3 * total
    # many small steps of the plain method
    plain = np.ones(300)
    for _ in range(20_000):
        plain = np.maximum(1.0, plain - posteriors @ ((tokens * plain) @ posteriors - target) / tokens.sum())
    assert np.abs((tokens * plain) @ posteriors - (tokens * rate) @ posteriors).max() <= 2e-3 * total


def test_mixing_counts_repeated_rows_and_ignores_other_columns(spark):
    # made-up texts of two domains; the other columns have the names of the result
    words = {"a": "red green blue", "b": "one two three"}
    rows = [(i, f"{words['a' if i % 4 else 'b']} " * 20, "a" if i % 4 else "b", "x", 7) for i in range(80)]
    rows += [rows[0], (500, None, "a", "x", 7), (501, "", None, "x", 7), (None, rows[1][1], "a", "x", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, rate string, n_tokens int")
    found = mix_documents(docs, docs, {"a": 0.5, "b": 0.4, "absent": 0.1}, least=1.0).collect()
    assert len(found) == len(rows) and all(r["on_target"] and r["rate"] >= 1.0 for r in found)
    assert {r["n_tokens"] for r in found if r["doc_id"] in (500, 501)} == {0}
    totals = np.sum([r["n_tokens"] * r["rate"] * np.array(r["posteriors"]) for r in found], axis=0)
    assert np.allclose(totals / totals.sum(), [5 / 9, 4 / 9, 0], atol=2e-3)


def test_domains_are_learnt_from_whole_distinct_texts(spark):
    # made-up texts that differ by domain only near their end, and thousands of copies of one
    words = {"a": "red green", "b": "one two"}
    text = lambda domain, i: "same " * 900 + f"{words[domain]} " * 400 + f"n{i}"
    rows = spark.createDataFrame([(text(d, i), d) for d in words for i in range(40)], "text string, lang string")
    first = rows.orderBy(F.xxhash64("text")).limit(1)
    copies = first.crossJoin(spark.range(5_100)).select("text", "lang")
    model = train_domains(rows.unionByName(copies), list(words))
    found = model.posteriors(word_shares(pa.array([text("a", 99), text("b", 99)]))[0])
    assert found[0][0] > 0.9 and found[1][1] > 0.9


def test_empty_tables_give_empty_results(spark, empty):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert find_exact_duplicates(empty).count() == 0
    assert find_near_duplicates(empty).count() == 0
    assert shard_documents(empty).count() == 0
    assert mix_documents(empty, empty, {"en": 1.0}).count() == 0
    assert score_quality(empty, train_quality(empty, labels)).count() == 0
