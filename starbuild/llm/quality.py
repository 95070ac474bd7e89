"""Text quality learnt from trusted positives and unlabelled web text.

A logistic model over simple measures of a text minimises the non-negative
unbiased risk: the loss on texts known to be good, plus what unlabelled text adds
as bad beyond the share that good text explains. That second part never counts
below zero. Only the share of good text in the corpus is needed, not examples of
bad text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starbuild.llm.chunks import slices
from starbuild.llm.words import owners, span_hashes, split_words, sums

TRAINING_ROWS = 20_000
STEPS = 600
RATE = 0.05
PENALTY = 1e-4

#: Bytes whose share of a text is measured: capitals, digits, end marks, other signs, line ends, non-ASCII.
BYTE_CLASSES = [
    [*range(ord("A"), ord("Z") + 1)],
    [*range(ord("0"), ord("9") + 1)],
    [*b".,;:!?"],
    [*b"#$%&*+/<=>@\\^_`{|}~[]()"],
    [*b"\n"],
    [*range(0x80, 0x100)],
]
CLASS_OF_BYTE = np.zeros((len(BYTE_CLASSES), 256), bool)
for _row, _members in zip(CLASS_OF_BYTE, BYTE_CLASSES):
    _row[_members] = True


def repeated(hashes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each text, the share of items seen before in it, and of the most frequent item."""
    own = owners(offsets)
    order = np.lexsort((hashes, own))
    hashes, own = hashes[order], own[order]
    new = np.append(True, (hashes[1:] != hashes[:-1]) | (own[1:] != own[:-1]))[: len(hashes)]
    starts = np.flatnonzero(new)
    most = np.zeros(len(offsets) - 1)
    np.maximum.at(most, own[starts], np.diff(np.append(starts, len(hashes))))
    n = np.maximum(np.diff(offsets), 1)
    return 1 - np.bincount(own[starts], minlength=len(n)) / n, most / n


def measures(texts: pa.Array) -> np.ndarray:
    """One row of measures for each text; a null counts as empty."""
    words = split_words(texts)
    data, ends = words.data, words.text_offsets
    size, count = np.diff(ends), np.diff(words.offsets)
    per_byte, per_word = np.maximum(size, 1), np.maximum(count, 1)
    shares = [sums(row[data], ends) / per_byte for row in CLASS_OF_BYTE]
    own = owners(words.offsets)
    same = (words.hashes[1:] == words.hashes[:-1]) & (own[1:] == own[:-1])
    lines = np.union1d(np.flatnonzero(data == 0x0A) + 1, ends[:-1][size > 0])
    lines = lines[lines < len(data)]
    line_ends = np.searchsorted(lines, ends)
    line_repeats, _ = repeated(span_hashes(data, lines), line_ends)
    word_repeats, top = repeated(words.hashes, words.offsets)
    columns = [
        np.log1p(size) / 5,
        np.log1p(count) / 5,
        size / per_word / 10,
        *shares,
        np.sqrt(shares[0]),
        np.sqrt(shares[3]),
        sums(np.append(same, False)[: len(own)], words.offsets) / per_word,
        word_repeats,
        word_repeats / np.log(count + 2),
        top,
        line_repeats,
        size == 0,
    ]
    return np.column_stack(columns).astype(float)


class QualityModel(NamedTuple):
    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    prior: float

    def inputs(self, rows: np.ndarray) -> np.ndarray:
        z = np.clip((rows - self.centre) / self.scale, -8, 8)
        return np.column_stack([np.ones(len(z)), z, z * z / 8])

    def score(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.inputs(rows) @ self.weights))


def fit(positive: np.ndarray, unlabelled: np.ndarray, prior: float) -> QualityModel:
    """Minimise the non-negative unbiased risk by gradient steps over all rows."""
    scale = unlabelled.std(axis=0)
    model = QualityModel(unlabelled.mean(axis=0), np.where(scale > 1e-9, scale, 1), np.zeros(0), prior)
    good, mixed = model.inputs(positive), model.inputs(unlabelled)
    weights = np.zeros(good.shape[1])
    weights[0] = np.log(prior / (1 - prior))
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, STEPS + 1):
        at_good, at_mixed = good @ weights, mixed @ weights
        p_good, p_mixed = 1 / (1 + np.exp(-at_good)), 1 / (1 + np.exp(-at_mixed))
        as_bad = np.logaddexp(0, at_mixed).mean() - prior * np.logaddexp(0, at_good).mean()
        bad_slope = p_mixed @ mixed / len(mixed) - prior * (p_good @ good) / len(good)
        # where good text explains more than all unlabelled text, step back from that fit
        slope = prior * ((p_good - 1) @ good) / len(good) + bad_slope if as_bad >= 0 else -bad_slope
        slope = slope + PENALTY * weights
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
        weights = weights - RATE * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return model._replace(weights=weights)


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text", 1 << 20):
            rows = measures(part["text"])
            values = pa.ListArray.from_arrays(
                pa.array(np.arange(len(rows) + 1) * rows.shape[1], pa.int32()), pa.array(rows.ravel())
            )
            yield pa.record_batch([part["good"], values], names=["good", "measures"])


def train_quality(texts: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> QualityModel:
    """Fit a model to texts and the labels of some of them.

    ``labels`` has ``id_col`` and ``quality``; rows with 1 are the trusted
    positives, and the share of 1 estimates the class prior. At most
    ``TRAINING_ROWS`` positives and as many other texts are used, chosen by a hash
    of the identifier. Without any positive every text gets the same score.
    """
    known = labels.where("quality is not null").groupBy(id_col).agg(F.max("quality").alias("quality"))
    counts = known.agg(F.count("*"), F.avg("quality")).first()
    prior = min(max(counts[1] if counts[0] else 0.5, 0.02), 0.98)
    order = F.xxhash64(F.col("id"))
    rows = texts.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    trusted = known.where("quality = 1").select(F.col(id_col).alias("id")).orderBy(order, "id").limit(TRAINING_ROWS)
    others = rows.select("id").orderBy(order.desc(), "id").limit(TRAINING_ROWS)
    picked = trusted.withColumn("good", F.lit(True)).unionByName(others.withColumn("good", F.lit(False)))
    # at most twice TRAINING_ROWS identifiers
    sample = rows.join(F.broadcast(picked), "id").select("good", "text")
    found = sample.mapInArrow(_measured, "good boolean, measures array<double>").toArrow()
    width = measures(pa.array([""])).shape[1]
    rows = found["measures"].combine_chunks().flatten().to_numpy().reshape(-1, width)
    good = found["good"].to_numpy().astype(bool)
    if not good.any() or good.all():
        return QualityModel(np.zeros(width), np.ones(width), np.zeros(2 * width + 1), prior)
    return fit(rows[good], rows[~good], prior)


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with the probability that a text is good in ``score_col``.

    Null and empty texts are scored as empty; all rows and columns stay.
    """

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        column = pa.array(texts, pa.string())
        batch = pa.record_batch([column], names=["text"])
        parts = [model.score(measures(part["text"])) for part in slices(batch, "text", 1 << 20)]
        return pd.Series(np.concatenate([*parts, np.empty(0)]))

    return docs.withColumn(score_col, score(F.col(text_col)))
