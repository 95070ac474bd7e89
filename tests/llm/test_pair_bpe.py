"""The encoder of tokenizer files against the public library."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest

pytest.importorskip("starbuild.llm")
tokenizers = pytest.importorskip("tokenizers")

from starbuild.llm.pair_bpe import PairBpe, decode_texts, encode_texts

SCHEMA = "doc_id long, text string, ids string, decoded int"


@pytest.fixture(scope="module")
def path():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def made_up_texts():
    """Deliberately disordered texts of letters, signs, marks and every kind of white space."""
    draw = random.Random(8)
    letters = "aaabcdehtsrÉéß ́  \n\t\x01\x1c\x85　世界🙂'.,!*0123"
    found = ["".join(draw.choice(letters) for _ in range(draw.randint(0, 80))) for _ in range(400)]
    found += ["".join(draw.choices("abehinorst", k=draw.randint(20, 300))) for _ in range(50)]
    long = " ".join("".join(draw.choices("aeinorst", k=7)) for _ in range(20_000))
    marked = ["it's <|endoftext|> we'll<|endoftext|><|endoftext|>", "<|endoftext|>", "a <|endoftext"]
    return [*found, "a" * 5_000, " " * 500, long, *marked, "", None, "the end", "the end"]


@pytest.mark.parametrize("special", [True, False])
def test_ids_and_texts_equal_the_library(spark, path, special):
    library = tokenizers.Tokenizer.from_file(path)
    library.encode_special_tokens = not special
    texts = made_up_texts()
    rows = [(i, text, "clash", 1) for i, text in enumerate(texts)] + [(None, "no identifier", "clash", 1), (0, texts[0], "clash", 1)]
    encoded = encode_texts(spark.createDataFrame(rows, SCHEMA).repartition(3), path, special=special)
    found = decode_texts(encoded, path).collect()
    assert len(found) == len(rows)
    for row in found:
        text = "no identifier" if row["doc_id"] is None else texts[row["doc_id"]] or ""
        ids = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids
        assert row["decoded"] == text == library.decode(ids, skip_special_tokens=False)


def test_bytes_that_are_no_text_decode_as_in_the_library(path):
    with open(path, "rb") as file:
        bpe = PairBpe(file.read())
    library = tokenizers.Tokenizer.from_file(path)
    draw = random.Random(1)
    rows = [[draw.randrange(256) for _ in range(12)] for _ in range(200)]
    found = bpe.decode(pa.array([np.array(ids, "<u4").tobytes() for ids in rows] + [None], pa.binary())).to_pylist()
    assert found == [*library.decode_batch(rows, skip_special_tokens=False), None]


def test_empty_table(spark, path):
    assert decode_texts(encode_texts(spark.createDataFrame([], SCHEMA), path), path).collect() == []
