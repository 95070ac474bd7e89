"""Phrase mining against counting every phrase of small made-up texts."""

import random
import re
from collections import Counter

import pytest

pytest.importorskip("starbuild.llm")

from starbuild.llm import phrases
from starbuild.llm.phrases import mine_phrases

SCHEMA = "n string, text string, lang string, phrase int"


def brute_force(rows, least, most, covered):
    counts, totals = {}, Counter()
    for _, text, lang, _ in rows:
        lang = lang if lang is not None else "und"
        own = counts.setdefault(lang, Counter())
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            own.update(tuple(words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    out = set()
    for lang, own in counts.items():
        candidates = {p: a for p, a in own.items() if len(p) > 1 and a >= least}
        held = Counter()
        for p, a in candidates.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    held[p[i : i + k]] = max(held[p[i : i + k]], a)
        found = []
        for p, a in candidates.items():
            if 100 * held[p] >= covered * a:
                continue
            cuts = [(2_000_000 * a // (own[p[:k]] + own[p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            found.append((-score, -a, " ".join(p).encode(), own[p[:k]], own[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:most], 1):
            out.add((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return out


def made_up_rows(seed):
    """Frequent and rare words, set phrases that many texts repeat, and odd signs between them."""
    draw = random.Random(seed)
    words = ["the", "of", "The", "Ä", "zé", "\x1c", *[f"w{i}" for i in range(25)]]
    fixed = [" ".join(draw.choices(words, k=draw.randint(2, 7))) for _ in range(12)]
    gaps = [" "] * 12 + ["  ", "\t", ", ", ".", "\n", " \r\n ", "!?"]

    def text():
        parts = [draw.choice(fixed) if draw.random() < 0.5 else draw.choice(words[: draw.choice([3, 31])]) for _ in range(30)]
        return "".join(part + draw.choice(gaps) for part in parts)

    rows = [("clash", text(), draw.choice(["en", "en", "de", None]), 1) for _ in range(250)]
    return [*rows, ("clash", None, "en", 1), ("clash", "", "fr", 1), ("clash", " ".join(rows[0][1] for _ in range(20)), "en", 1), *rows[:20]]


@pytest.mark.parametrize("most, least, covered", [(15, 5, 80), (60, 3, 80), (10_000, 4, 50)])
def test_phrases_equal_a_full_count(spark, most, least, covered):
    rows = made_up_rows(most)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = mine_phrases(docs, least=least, most=most, covered=covered).collect()
    assert {tuple(row) for row in found} == brute_force(rows, least, most, covered)
    assert found


def test_colliding_bits_change_nothing(spark, monkeypatch):
    monkeypatch.setattr(phrases, "LEAST_BITS", 64)
    monkeypatch.setattr(phrases, "MOST_BITS", 64)
    rows = made_up_rows(3)
    found = mine_phrases(spark.createDataFrame(rows, SCHEMA), least=4, most=30).collect()
    assert {tuple(row) for row in found} == brute_force(rows, 4, 30, 80)


def test_no_texts_no_phrases(spark):
    assert mine_phrases(spark.createDataFrame([], SCHEMA)).collect() == []
