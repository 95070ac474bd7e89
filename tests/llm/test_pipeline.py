"""Documents keep their place in the pipeline whatever their identifiers are."""

import pytest

pytest.importorskip("starbuild.llm")

import corpus_pipeline
from starbuild.llm.tables import written


def test_texts_without_own_identifiers_stay(spark, tmp_path):
    # made-up texts: some without an identifier, some that share one, and one exact copy
    texts = [" ".join(f"w{i}x{k}" for k in range(30)) for i in range(12)]
    ids = [None] * 4 + [7] * 4 + [1, 2, 3, 4]
    rows = [(i, text, "en") for i, text in zip(ids, texts)] + [(None, texts[-1], "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(3)
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    for name, stage in corpus_pipeline.STAGES[:4]:
        docs = written(stage(spark, docs, str(tmp_path)), f"test-{name}")
        found = [(r["doc_id"], r["text"]) for r in docs.collect()]
        assert {text for _, text in found} == set(texts), name
    assert sorted(found, key=str) == sorted(zip(ids, texts), key=str)
