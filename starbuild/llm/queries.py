"""Each corpus operator applied to its whole table, with a digest of its result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starbuild.llm.byte_bpe import decode_documents, encode_documents
from starbuild.llm.cover_tree import find_near_vectors
from starbuild.llm.exact_dedup import find_exact_duplicates
from starbuild.llm.html_text import extract_text
from starbuild.llm.language_model import score_texts
from starbuild.llm.mixing import mix_documents
from starbuild.llm.ngram_join import find_near_duplicates
from starbuild.llm.pair_bpe import decode_texts, encode_texts
from starbuild.llm.phrases import mine_phrases
from starbuild.llm.quality import score_quality, train_quality
from starbuild.llm.sharding import shard_documents
from starbuild.llm.tables import read_table
from starbuild.llm.token_files import read_token_files, write_token_files
from starbuild.llm.whitening import whiten_vectors
from starbuild.session import fresh_path

END_OF_DOCUMENT = 1
GOOD_FROM = 0.3
LANGUAGE_WEIGHTS = {"en": 0.5, "fr": 0.175, "de": 0.175, "es": 0.15}


def tokenizer_file(name: str) -> str:
    """A public vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents_in_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in sixteen shards of nearly equal bytes."""
    return shard_documents(read_table(spark, folder, "documents"), shards=16).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with identical texts; the newest of each stays."""
    return find_exact_duplicates(read_table(spark, folder, "documents"), keep="largest")


def token_files_read_back(spark: SparkSession, folder: str) -> DataFrame:
    """Ids of all documents, written to a token folder and read from it."""
    path = fresh_path(spark, "token-files")
    docs = read_table(spark, folder, "documents")
    write_token_files(docs, path, tokenizer_file("word_bpe_49k.json"), END_OF_DOCUMENT)
    ids = read_token_files(spark, path)
    return ids.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded to byte-level BPE ids and decoded again."""
    vocabulary = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    encoded = encode_documents(read_table(spark, folder, "documents"), vocabulary)
    return decode_documents(encoded, vocabulary).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def fold(folds: int) -> Column:
    """A document's fold, by the CRC-32 of its identifier as text."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, by a model that never sees the labels of the first of five folds."""
    docs = read_table(spark, folder, "documents")
    seen = fold(5) != 0
    model = train_quality(docs.where(seen), read_table(spark, folder, "labels").where(seen))
    return score_quality(docs, model).select(
        "doc_id", (~seen).alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted")
    )


def document_rates(spark: SparkSession, folder: str) -> DataFrame:
    """How often to use each document so that the languages reach their target shares, each at least once."""
    docs = read_table(spark, folder, "documents")
    return mix_documents(docs, docs, LANGUAGE_WEIGHTS, least=1.0)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents chained by five-word shingles that three quarters or more of both share."""
    return find_near_duplicates(read_table(spark, folder, "documents"), size=5, percent=75)


def document_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """The probability of every document under a model of six folds in seven."""
    return score_texts(read_table(spark, folder, "documents"), held=fold(7) == 2)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(read_table(spark, folder, "pages"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings chained by a cosine of 0.95 or more."""
    return find_near_vectors(read_table(spark, folder, "embeddings"), cosine=0.95)


def language_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words most belong together."""
    return mine_phrases(read_table(spark, folder, "documents"), least=30, most=2_000, covered=80)


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings on 32 principal components of unit variance."""
    found = whiten_vectors(read_table(spark, folder, "embeddings"), components=32)
    return found.withColumn("deviation", F.col("deviation").cast("long"))


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded by a tokenizer file and decoded again."""
    tokenizer = tokenizer_file("byte_bpe_50k.json")
    encoded = encode_texts(read_table(spark, folder, "documents"), tokenizer)
    return decode_texts(encoded, tokenizer).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
