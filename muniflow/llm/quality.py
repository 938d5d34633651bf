"""Scores text quality by the votes of the nearest labelled texts.

Texts are counted as pairs of neighbouring bytes and as repeated words, weighted
by how rare a pair is, and projected to the leading singular vectors of a labelled
sample.  The sample's vectors are broadcast; every document is compared with all
of them, block by block, and its most similar neighbours vote with their cosine.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from muniflow.llm.corpus import read

SAMPLE = 3000
BINS = 4096
TOPICS = 64
NEIGHBOURS = 15
BLOCK = 256


def features(text: str) -> np.ndarray:
    """Damped shares of hashed byte pairs, and in the last bin of words that repeat the one before."""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8).astype(np.uint32)
    out = np.zeros(BINS, np.float32)
    if len(data) > 1:
        pairs = (data[:-1] * 256 + data[1:]) * np.uint32(2654435761) >> np.uint32(20)
        out += np.bincount(pairs, minlength=BINS)
    words = text.split()
    out[-1] = sum(map(eq, words, words[1:])) * 20
    return np.sqrt(out / max(len(data), 1))


@dataclass
class Neighbours:
    """Labelled vectors with the projection that leads to them."""

    weights: np.ndarray
    topics: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def project(self, counts: np.ndarray) -> np.ndarray:
        own = (counts * self.weights) @ self.topics
        return own / np.maximum(np.linalg.norm(own, axis=1, keepdims=True), 1e-12)

    def score(self, counts: np.ndarray) -> np.ndarray:
        """The share of label 1 among the nearest vectors, each weighted by its cosine."""
        if not len(self.labels):
            return np.full(len(counts), 0.5)
        near = self.project(counts) @ self.vectors.T
        k = min(NEIGHBOURS, len(self.labels))
        best = np.argpartition(-near, k - 1, axis=1)[:, :k]
        votes = np.maximum(np.take_along_axis(near, best, 1), 0) ** 4
        prior = self.labels.mean()
        return np.clip(((votes * self.labels[best]).sum(1) + 1e-3 * prior) / (votes.sum(1) + 1e-3), 0, 1)


def leading_directions(rows: np.ndarray, n: int, rounds: int = 6) -> np.ndarray:
    """The ``n`` leading right singular vectors of ``rows``, by subspace iteration."""
    basis = np.random.default_rng(1).normal(size=(rows.shape[1], n)).astype(np.float32)
    for _ in range(rounds):
        basis = np.linalg.qr(rows.T @ (rows @ basis))[0]
    return basis


def fit(counts: np.ndarray, labels: np.ndarray) -> Neighbours:
    """Latent semantic vectors of labelled feature rows."""
    weights = (np.log((1 + len(counts)) / (1 + (counts > 0).sum(0))) + 0.1).astype(np.float32)
    model = Neighbours(weights, leading_directions(counts * weights, TOPICS), np.zeros((0, TOPICS), np.float32), labels.astype(np.float32))
    model.vectors = model.project(counts)
    return model


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Neighbours:
    """Fit on ``sample`` labelled documents, chosen by a hash of their id.

    Documents without a text, an id or a label of 0 or 1 are left out, and so are
    those that ``labels`` marks both ways.
    """
    known = labels.filter("quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("_label"), F.max("quality").alias("_other"))
    chosen = known.filter("_label = _other").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample).select("doc_id", "_label")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            yield pd.DataFrame({"doc_id": rows["doc_id"], "_label": rows["_label"], "_counts": [features(t).astype(np.float16).tobytes() for t in rows["text"]]})

    rows = docs.filter("text is not null").select("doc_id", "text").join(F.broadcast(chosen), "doc_id").mapInPandas(
        count, "doc_id long, _label int, _counts binary").toPandas().drop_duplicates("doc_id").sort_values("doc_id")
    counts = np.frombuffer(b"".join(rows["_counts"]), np.float16).reshape(len(rows), BINS).astype(np.float32)
    return fit(counts, rows["_label"].to_numpy())


def quality_scorer(spark: SparkSession, model: Neighbours) -> Callable[[Column], Column]:
    """A function from a text column to scores between 0 and 1; higher is better.

    Null and empty texts get the share of good texts among the labelled ones.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        blocks = [texts.iloc[i:i + BLOCK] for i in range(0, len(texts), BLOCK)]
        scores = [shared.value.score(np.stack([features(t or "") for t in block])) for block in blocks]
        return pd.Series(np.concatenate(scores) if scores else [], dtype=float)

    return score


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept away from training: one in five, by its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def quality_report(spark: SparkSession, folder: str, threshold: float = 0.3) -> DataFrame:
    """Quality scores of all rows of ``documents``, learned from the labels that are not held out."""
    docs = read(spark, folder, "documents")
    model = train(docs, read(spark, folder, "labels").filter(~held_out()))
    scored = docs.select("doc_id", quality_scorer(spark, model)("text").alias("score"))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
