"""Token ids in compressed files that give quick access to short documents.

Layout of a token folder, both parts Parquet tables:

``dictionary``
    One row: ``dictionary_hash`` (SHA-256), ``dictionary`` (zstandard, trained on
    serialised id arrays) and ``id_bytes``, the width of one id.
``blocks``
    Rows of consecutive documents in ascending identifier order: ``part`` and
    ``start`` (ids of the part before the block), ``dictionary_hash``, and for each
    document its identifier, its number of ids and the end of its frame.
    ``frames`` holds one zstandard frame for each document, so one document is
    read without unpacking its neighbours.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starbuild.llm.chunks import distinct_chunks, gather, slices

BLOCKS = (
    "part int, start long, tokens long, dictionary_hash string, doc_ids array<long>, "
    "n_tokens array<long>, frame_ends array<long>, frames binary"
)
DICTIONARY = "dictionary_hash string, dictionary binary, id_bytes int"

SAMPLE_DOCUMENTS = 1_000
SAMPLE_CHARACTERS = 16_384
DICTIONARY_BYTES = 64 << 10
LEVEL = 3
KEPT_BYTES = 32 << 20
JOINED_CHUNKS = 200
SEPARATOR = "\x01"


class ChunkEncoder:
    """Encodes each distinct chunk once with a tokeniser that drops white space.

    Known chunks are one Arrow array; their ids follow each other in one flat array.
    The first, an empty chunk, stands for the end of a document.
    """

    def __init__(self, model: str, end_id: int):
        self.tokenizer = Tokenizer.from_str(model)
        self.tokenizer.encode_special_tokens = True
        (self.separator,) = self.tokenizer.encode(SEPARATOR, add_special_tokens=False).ids
        self.end_id = end_id
        self.forget()

    def forget(self) -> None:
        self.known = pa.array([""])
        self.ids, self.lengths = np.array([self.end_id], np.uint32), np.array([1])

    def learn(self, chunks: pa.Array) -> np.ndarray:
        """Add new chunks and return their places; many go to the tokeniser as one text with separators."""
        apart = pc.match_substring(chunks, SEPARATOR)
        places = np.empty(len(chunks), np.int64)
        places[np.argsort(apart.to_numpy(zero_copy_only=False), kind="stable")] = len(self.known) + np.arange(len(chunks))
        plain, odd = chunks.filter(pc.invert(apart)), chunks.filter(apart)
        words = plain.to_pylist()
        joined = [f" {SEPARATOR} ".join([*words[at : at + JOINED_CHUNKS], ""]) for at in range(0, len(words), JOINED_CHUNKS)]
        found = self.tokenizer.encode_batch_fast(joined, add_special_tokens=False)
        ids = np.concatenate([np.empty(0, np.uint32), *[np.array(e.ids, np.uint32) for e in found]])
        ends = ids == self.separator
        alone = [np.array(self.tokenizer.encode(c, add_special_tokens=False).ids, np.uint32) for c in odd.to_pylist()]
        self.known = pa.concat_arrays([self.known, plain, odd])
        self.ids = np.concatenate([self.ids, ids[~ends], *alone])
        lengths = np.diff(np.flatnonzero(ends), prepend=-1) - 1
        self.lengths = np.concatenate([self.lengths, lengths, np.array([len(a) for a in alone], np.int64)])
        return places

    def encode(self, texts: pa.Array, kind: np.dtype) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each with the end id, and where each starts and the last one ends."""
        chunks = distinct_chunks(texts, plain=True)
        if self.known.nbytes + self.ids.nbytes > KEPT_BYTES:
            self.forget()
        place = pc.index_in(chunks.distinct, value_set=self.known).fill_null(-1).to_numpy().astype(np.int64)
        place[place < 0] = self.learn(chunks.distinct.filter(pa.array(place < 0)))
        # the end id is one more chunk behind the last of each text
        index = np.insert(place[chunks.index], chunks.offsets[1:], 0)
        ids, ends = gather(self.ids, self.lengths, index)
        return ids.astype(kind), ends[chunks.offsets + np.arange(len(chunks.offsets))]


@lru_cache(maxsize=2)
def encoder(model: str, end_id: int) -> ChunkEncoder:
    """One encoder for each tokeniser and Python worker."""
    return ChunkEncoder(model, end_id)


def train_dictionary(samples: list[bytes]) -> bytes:
    """A shared dictionary, or nothing where the samples are too few to train one."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer: str,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Encode every whole text and write the ids to a new token folder.

    ``tokenizer`` is the path of a tokenizers file whose model drops white space.
    Each document ends with ``end_id``; a null text holds nothing else. Documents
    come in ascending identifier order, nulls first, and repeated rows are all
    written. Other columns are ignored. The dictionary is trained on the first
    ``SAMPLE_CHARACTERS`` characters of ``SAMPLE_DOCUMENTS`` documents; it changes
    only how small the files get.
    """
    spark = docs.sparkSession
    with open(tokenizer, encoding="utf-8") as file:
        model = file.read()
    width = 2 if max(Tokenizer.from_str(model).get_vocab_size(), end_id + 1) <= 1 << 16 else 4
    kind = np.dtype(f"<u{width}")
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sample = rows.select(F.left("text", F.lit(SAMPLE_CHARACTERS)).alias("text")).limit(SAMPLE_DOCUMENTS).toArrow()
    texts = pa.array(sample["text"].to_pylist(), pa.string())
    ids, ends = encoder(model, end_id).encode(texts, kind)
    dictionary = train_dictionary([ids[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:])])
    digest = hashlib.sha256(dictionary).hexdigest()
    spark.createDataFrame([(digest, bytearray(dictionary), width)], DICTIONARY).write.parquet(f"{path}/dictionary")
    shared = spark.sparkContext.broadcast((model, dictionary))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, dictionary = shared.value
        compressor = zstandard.ZstdCompressor(level=LEVEL, dict_data=zstandard.ZstdCompressionDict(dictionary))
        part, start = TaskContext.get().partitionId(), 0
        for batch in batches:
            for rows in slices(batch, "text"):
                ids, ends = encoder(model, end_id).encode(rows["text"], kind)
                frames = [compressor.compress(ids[a:b].tobytes()) for a, b in zip(ends[:-1], ends[1:])]
                block = {
                    "part": part,
                    "start": start,
                    "tokens": len(ids),
                    "dictionary_hash": digest,
                    "doc_ids": rows["id"].to_pylist(),
                    "n_tokens": np.diff(ends),
                    "frame_ends": np.cumsum([len(f) for f in frames]),
                    "frames": b"".join(frames),
                }
                yield pa.RecordBatch.from_pylist([block], schema=BLOCK_SCHEMA)
                start += len(ids)

    ordered = rows.repartitionByRange("id").sortWithinPartitions("id")
    ordered.mapInArrow(encode, BLOCKS).write.option("compression", "none").parquet(f"{path}/blocks")


BLOCK_SCHEMA = pa.schema(
    [
        ("part", pa.int32()),
        ("start", pa.int64()),
        ("tokens", pa.int64()),
        ("dictionary_hash", pa.string()),
        ("doc_ids", pa.list_(pa.int64())),
        ("n_tokens", pa.list_(pa.int64())),
        ("frame_ends", pa.list_(pa.int64())),
        ("frames", pa.binary()),
    ]
)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a token folder: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` counts the ids of all documents before it; ``ids`` holds unsigned
    32-bit little-endian integers.
    """
    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
    digest, dictionary, width = spark.read.schema(DICTIONARY).parquet(f"{path}/dictionary").first()
    shared = spark.sparkContext.broadcast(bytes(dictionary))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(shared.value))
        for batch in batches:
            for block in batch.to_pylist():
                if block["dictionary_hash"] != digest:
                    raise ValueError(f"block packed with dictionary {block['dictionary_hash']}, not {digest}")
                frames, ends, counts = memoryview(block["frames"]), block["frame_ends"], np.array(block["n_tokens"])
                data = [decompressor.decompress(frames[a:b]) for a, b in zip([0, *ends], ends)]
                columns = [
                    pa.array(block["doc_ids"], pa.int64()),
                    pa.repeat(pa.scalar(block["part"], pa.int32()), len(data)),
                    pa.array(block["start"] + np.cumsum(counts) - counts),
                    pa.array(counts),
                    pa.array([np.frombuffer(d, f"<u{width}").astype("<u4").tobytes() for d in data], pa.binary()),
                ]
                yield pa.record_batch(columns, names=["doc_id", "part", "start", "n_tokens", "ids"])

    documents = blocks.mapInArrow(decode, "doc_id long, part int, start long, n_tokens long, ids binary")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # one row for each written partition
    parts = blocks.groupBy("part").agg(F.sum("tokens").alias("tokens"))
    parts = parts.select("part", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("before"))
    return documents.join(F.broadcast(parts), "part").select(
        "doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids"
    )
