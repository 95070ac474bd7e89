"""From raw documents to token ids, stage by stage.

Bad texts go, exact and near copies are reduced to one, languages are brought to
their target shares by using some documents twice, and the rest is encoded. Each
stage reads what the one before it wrote. The first one numbers the rows, since a
source may deliver no identifiers, or one for many texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starbuild.llm.byte_bpe import encode_documents
from starbuild.llm.exact_dedup import find_exact_duplicates
from starbuild.llm.mixing import mix_documents
from starbuild.llm.ngram_join import find_near_duplicates
from starbuild.llm.quality import score_quality, train_quality
from starbuild.llm.queries import GOOD_FROM, LANGUAGE_WEIGHTS, tokenizer_file
from starbuild.llm.tables import read_table, written


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a ``row_key`` for each row, in the order of ``doc_id`` with nulls last."""
    order = [F.col("doc_id").asc_nulls_last(), F.col("_row")]
    rows = docs.withColumn("_row", F.monotonically_increasing_id())
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    return rows.drop("_row").withColumn("row_key", F.monotonically_increasing_id())


def _only(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``row_key`` is in ``kept``."""
    return docs.join(kept.select("row_key"), "row_key", "left_semi")


def drop_bad_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality model does not reject."""
    model = train_quality(docs, read_table(spark, folder, "labels"))
    return score_quality(_numbered(docs), model, score_col="_score").where(F.col("_score") >= GOOD_FROM).drop("_score")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each text."""
    return _only(docs, find_exact_duplicates(docs, id_col="row_key").where("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of each group of near duplicates."""
    return _only(docs, find_near_duplicates(docs, id_col="row_key").where("row_key = component_id"))


def mix_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document at least once, those of rarer languages more often."""
    copies = mix_documents(docs, docs, LANGUAGE_WEIGHTS, least=1.0, id_col="row_key").select("row_key", "copies")
    again = copies.withColumn("_copy", F.explode(F.sequence(F.lit(1), "copies"))).select("row_key")
    return docs.join(again, "row_key").select(docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The byte-level BPE ids of every document."""
    return encode_documents(docs, tokenizer_file("byte_bpe_multi_50k.tiktoken"))


STAGES = [
    ("quality", drop_bad_texts),
    ("exact_copies", drop_exact_copies),
    ("near_copies", drop_near_copies),
    ("languages", mix_languages),
    ("token_ids", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), f"corpus-{name}")
    return docs
