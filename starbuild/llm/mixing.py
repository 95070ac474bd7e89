"""Document rates that give each domain its target share of the tokens.

A softmax classifier, fitted to labelled texts, says how far each document belongs
to each domain. Projected-gradient least squares then finds how often every
document is to be used, so that the expected tokens of each domain match the
targets. The gradient needs one sum for each domain, so every step is one
aggregation over a narrow table.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starbuild.llm.chunks import slices
from starbuild.llm.tables import written
from starbuild.llm.words import owners, split_words

log = logging.getLogger(__name__)

BUCKETS = 1 << 10
TRAINING_ROWS = 5_000
STEPS = 300
MOST_ROUNDS = 20
TOLERANCE = 1e-3


def word_shares(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For each text, the square roots of its word shares in hash buckets, and its number of words."""
    words = split_words(texts)
    n = len(texts)
    cells = owners(words.offsets) * BUCKETS + (words.hashes % np.uint64(BUCKETS)).astype(np.int64)
    counts = np.bincount(cells, minlength=n * BUCKETS).reshape(n, BUCKETS).astype(np.float32)
    lengths = np.diff(words.offsets)
    return np.sqrt(counts / np.maximum(lengths, 1)[:, None]), lengths


class DomainModel(NamedTuple):
    domains: list[str]
    weights: np.ndarray
    bias: np.ndarray

    def posteriors(self, shares: np.ndarray) -> np.ndarray:
        logits = shares @ self.weights + self.bias
        odds = np.exp(logits - logits.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True)


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The word shares of each distinct text of a task."""
    seen: set[tuple[str, int]] = set()
    for batch in batches:
        new = []
        for pair in zip(batch["domain"].to_pylist(), batch["key"].to_pylist()):
            new.append(pair not in seen)
            seen.add(pair)
        for part in slices(batch.filter(pa.array(new, pa.bool_())), "text", 1 << 20):
            for start in range(0, len(part), 1_000):
                own = part.slice(start, 1_000)
                shares = pa.array([row.tobytes() for row in word_shares(own["text"])[0].astype(np.float32)], pa.binary())
                yield pa.record_batch([own["domain"], own["key"], shares], names=["domain", "key", "shares"])


def train_domains(labelled: DataFrame, domains: list[str], text_col: str = "text", domain_col: str = "lang") -> DomainModel:
    """Fit the classifier to at most ``TRAINING_ROWS`` distinct labelled texts, as many of each domain.

    They are chosen by their hash, and weigh as much as their domain has distinct
    texts. Rows with another domain or none are left out. No text belongs to a domain
    without labelled texts; without any row, each domain is equally likely for every text.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = labelled.where(F.col(domain_col).isin(domains)).select(
        F.col(domain_col).alias("domain"), F.xxhash64(text).alias("key"), text.alias("text")
    )
    distinct = written(rows.select("domain", "key").distinct(), "domain-texts")
    sizes = {r["domain"]: r["count"] for r in distinct.groupBy("domain").count().collect()}
    most = max(1, TRAINING_ROWS // len(domains))
    chosen = [distinct.where(F.col("domain") == domain).orderBy("key").limit(most) for domain in sizes]
    weights, bias = np.zeros((BUCKETS, len(domains)), np.float32), np.zeros(len(domains), np.float32)
    if chosen:
        bias[[domain not in sizes for domain in domains]] = -np.inf
        # at most TRAINING_ROWS keys
        picked = rows.join(F.broadcast(reduce(DataFrame.unionByName, chosen)), ["domain", "key"])
        found = picked.mapInArrow(_measured, "domain string, key long, shares binary").dropDuplicates(["domain", "key"])
        found = found.toArrow().sort_by([("domain", "ascending"), ("key", "ascending")])
        shares = np.frombuffer(b"".join(found["shares"].to_pylist()), np.float32).reshape(-1, BUCKETS)
        truth = np.array(found["domain"].to_pylist())[:, None] == np.array(domains)
        weight = truth @ np.array([sizes.get(domain, 0) / min(most, sizes.get(domain, most)) for domain in domains])
        weight = (weight / weight.sum())[:, None]
        for _ in range(STEPS):
            error = weight * (DomainModel(domains, weights, bias).posteriors(shares) - truth)
            weights = weights - (10 * shares.T @ error).astype(np.float32)
            bias = bias - error.sum(axis=0).astype(np.float32)
    return DomainModel(domains, weights, bias)


def memberships(docs: DataFrame, model: DomainModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_tokens`` (words) and ``posteriors`` of every document."""

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 1 << 20):
                for start in range(0, len(part), 1_000):
                    own = part.slice(start, 1_000)
                    shares, lengths = word_shares(own["text"])
                    values = model.posteriors(shares).astype(float)
                    offsets = pa.array(np.arange(len(own) + 1) * values.shape[1], pa.int32())
                    lists = pa.ListArray.from_arrays(offsets, pa.array(values.ravel()))
                    yield pa.record_batch([own["id"], pa.array(lengths), lists], names=["id", "n_tokens", "posteriors"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(predict, f"id {kind}, n_tokens long, posteriors array<double>").withColumnRenamed("id", id_col)


def fit_rates(members: DataFrame, weights: dict[str, float], least: float = 0.0, tokens: float | None = None) -> DataFrame:
    """``members`` with a ``rate`` of at least ``least`` for each document, and whether the targets are met.

    The rates minimise the squared error of the domains' expected tokens. Each step
    follows the gradient, measured by how domains overlap in those documents that
    can still move, and lifts rates below ``least`` back to it. ``weights`` are the
    domains' target shares in the order of ``posteriors``. ``tokens`` is the target
    total, by default the smallest at which no domain has to give up tokens; it rises
    with the tokens that documents of one domain bring to another. A domain without
    text stays empty, and the others share its part.

    ``on_target`` is true if every domain ends within ``TOLERANCE`` of all tokens. It is
    false for targets out of reach, for instance where no document clearly belongs to a
    domain; the rates are then the closest that were found.
    """
    shares = np.array(list(weights.values()), float)
    posterior = [F.col("posteriors")[d] for d in range(len(shares))]
    rate = F.lit(max(1.0, least))

    def totals(moving: Column) -> tuple[np.ndarray, np.ndarray]:
        """The expected tokens of each domain, and the overlap of domains in ``moving`` documents."""
        expected = [F.sum(F.col("n_tokens") * rate * p) for p in posterior]
        overlap = [F.sum(F.when(moving, F.col("n_tokens") * p * q)) for p in posterior for q in posterior]
        sums = np.array([float(v or 0) for v in members.agg(*expected, *overlap).first()])
        return sums[: len(shares)], sums[len(shares) :].reshape(len(shares), -1)

    now, overlap = totals(F.lit(True))
    held = (shares > 0) & (now > 0)
    if not held.any():
        return members.withColumn("rate", rate).withColumn("on_target", F.lit(not now.any()))
    shares = np.where(held, shares, 0) / shares[held].sum()
    total, error, closest = tokens or 0.0, np.inf, rate
    for _ in range(MOST_ROUNDS):
        if tokens is None:
            total = max(total, (now[held] / shares[held]).max())
        excess = now - total * shares
        if np.abs(excess).max() / total < error - TOLERANCE / 1_000:
            error, closest = np.abs(excess).max() / total, rate
        if error <= TOLERANCE:
            break
        slope = np.linalg.pinv(overlap, rcond=1e-6) @ excess
        rate = F.greatest(F.lit(float(least)), rate - sum(p * float(s) for p, s in zip(posterior, slope)))
        now, overlap = totals(rate > least)
    else:
        log.warning("the closest rates miss the target shares by %.2f %% of all tokens", 100 * error)
    return members.withColumn("rate", closest).withColumn("on_target", F.lit(bool(error <= TOLERANCE)))


def mix_documents(
    docs: DataFrame,
    labelled: DataFrame,
    weights: dict[str, float],
    least: float = 0.0,
    id_col: str = "doc_id",
    text_col: str = "text",
    domain_col: str = "lang",
) -> DataFrame:
    """How often to use each document so that the domains reach their target ``weights``.

    Returns ``id_col``, ``n_tokens``, ``posteriors``, ``rate``, ``on_target`` (see
    :func:`fit_rates`) and ``copies``, the rate rounded up or down by a hash of the
    identifier so that its mean is kept.
    Null and empty texts have no tokens and the posteriors of an empty text.
    Repeated rows count each; other columns are ignored.
    """
    model = train_domains(labelled, list(weights), text_col, domain_col)
    members = written(memberships(docs, model, id_col, text_col), "memberships")
    chance = F.pmod(F.xxhash64(F.col(id_col), F.lit("copies")), F.lit(1 << 30)) / float(1 << 30)
    return fit_rates(members, weights, least).withColumn("copies", F.floor(F.col("rate") + chance).cast("int"))
