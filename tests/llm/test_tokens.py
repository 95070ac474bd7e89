"""Encoders against the public libraries, and exact round trips."""

import base64
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

pytest.importorskip("starbuild.llm")
tiktoken = pytest.importorskip("tiktoken")

from plain_model import text_scores
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starbuild.llm.byte_bpe import SPLIT_PATTERN, decode_documents, encode_documents
from starbuild.llm.language_model import score_texts
from starbuild.llm.token_files import read_token_files, write_token_files
from starbuild.session import fresh_path

SCHEMA = "doc_id long, text string, ids string"


@pytest.fixture(scope="module")
def folder():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return os.environ["TOKENIZER_DIR"]


def texts():
    """Made-up texts of letters, signs, marks and every kind of white space, deliberately disordered."""
    draw = random.Random(5)
    letters = "aaabcdehtsrÉéß ́  \n\t\x01\x1c\x85　世界🙂'.,!*0123"
    found = ["".join(draw.choice(letters) for _ in range(draw.randint(0, 80))) for _ in range(300)]
    return [*found, "a" * 3_000, " " * 500, "it's we'll <|endoftext|> <|startoftext|>", "", None, "the end", "the end"]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, text, "clash") for i, text in enumerate(texts())], SCHEMA).repartition(3)


def test_byte_bpe_equals_the_library_and_decodes(folder, docs):
    path = os.path.join(folder, "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = decode_documents(encode_documents(docs, path), path).collect()
    assert len(rows) == len(texts())
    for row in rows:
        text = texts()[row["doc_id"]] or ""
        assert row["ids"] == library.encode_ordinary(text)
        assert bytes(row["decoded"]) == text.encode()


def test_token_files_return_what_the_library_encodes(folder, spark, docs):
    path, model = fresh_path(spark, "token-files"), os.path.join(folder, "word_bpe_49k.json")
    library = Tokenizer.from_file(model)
    library.encode_special_tokens = True
    write_token_files(docs, path, model, end_id=1)
    start = 0
    for row in read_token_files(spark, path).orderBy("doc_id").collect():
        ids = [*library.encode(texts()[row["doc_id"]] or "", add_special_tokens=False).ids, 1]
        assert (row["start"], row["n_tokens"]) == (start, len(ids))
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids
        start += len(ids)


def test_scores_equal_the_model_worked_out_in_plain_python(spark):
    draw = random.Random(3)
    # made-up prose: few frequent words, many rare ones built from the same syllables
    parts = ["an", "er", "tion", "ing", "the", "st", "ou"]
    word = lambda: draw.choice(parts) if draw.random() < 0.6 else "".join(draw.choices(parts, k=4))
    rows = [(i, " ".join(word() for _ in range(60))) for i in range(200)] + [(200, None), (201, ""), (202, "The THE")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: r for r in score_texts(docs, held=F.col("doc_id") % 4 == 0).collect()}
    tokens = {i: [*re.findall(r"\S+", (text or "").lower()), None] for i, text in rows}
    counts = Counter(t for i, own in tokens.items() if i % 4 for t in own)
    n, v = counts.total(), len(counts)
    for i, own in tokens.items():
        row = found[i]
        assert (row["held_out"], row["n_tokens"], row["train_tokens"]) == (i % 4 == 0, len(own), n)
        assert row["n_known"] == sum(counts[t] > 0 for t in own)
        assert math.isclose(row["base_score"], sum(math.log10((counts[t] + 1) / (n + v + 1)) for t in own))
    scores = text_scores({i: own[:-1] for i, own in tokens.items()}, held={i for i in tokens if i % 4 == 0})
    for i, score in scores.items():
        assert math.isclose(found[i]["score"], score, abs_tol=1e-3)


def test_empty_tables_give_empty_results(folder, spark):
    empty = spark.createDataFrame([], SCHEMA)
    path = fresh_path(spark, "token-files")
    write_token_files(empty, path, os.path.join(folder, "word_bpe_49k.json"), end_id=1)
    assert read_token_files(spark, path).count() == 0
    assert encode_documents(empty, os.path.join(folder, "byte_bpe_multi_50k.tiktoken")).count() == 0
    assert score_texts(empty, held=F.lit(False)).count() == 0


def test_unseen_words_are_as_likely_as_their_letters(spark):
    # made-up texts: the held-out ones end in a known, a well-formed and a garbled word
    known = [(i, "the cat sat on the mat and the rat sat on the hat") for i in range(20)]
    rows = [*known, (100, "the cat sat"), (101, "the cat chat"), (102, "the cat zqxvjkw")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: r["score"] for r in score_texts(docs, held=F.col("doc_id") >= 100).collect()}
    assert found[100] > found[101] > found[102] + 5


def test_words_are_likelier_in_the_order_of_the_training_texts(spark):
    # made-up texts: names always follow the same words
    names = ["ann", "bob", "cid", "dan", "eve", "fay"]
    rows = [(i, f"dear {names[i % 6]} meets old {names[(i + 1) % 6]} at home") for i in range(300)]
    rows += [(1_000, "dear ann meets old bob at home"), (1_001, "home at bob old meets ann dear"), (1_002, "dear ann meets old cid at home")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = {r["doc_id"]: r for r in score_texts(docs, held=F.col("doc_id") >= 1_000).collect()}
    assert math.isclose(found[1_000]["base_score"], found[1_001]["base_score"])
    assert found[1_000]["score"] > found[1_001]["score"] + 3
    assert found[1_000]["score"] > found[1_000]["base_score"] + 3


def test_words_that_followed_each_other_once_are_likelier_together(spark):
    # made-up texts: greetings that repeat, and one text whose words stand nowhere else
    rows = [(i, f"dear {'abc'[i % 3]} meets old {'bca'[i % 3]} at home") for i in range(300)]
    rows += [(300, "quick brown foxes jump"), (1_000, "quick brown foxes jump"), (1_001, "foxes quick jump brown")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: r["score"] for r in score_texts(docs, held=F.col("doc_id") >= 1_000).collect()}
    assert found[1_000] > found[1_001] + 3
