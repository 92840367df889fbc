"""How toxic a text is, by a linear classifier on character n-grams.

Each n-gram's presence is scaled by its naive Bayes log-count ratio, the
logarithm of how much more frequent it is in toxic than in other texts. A
logistic regression on these scaled features gives the score. The classifier is
fitted on a bounded sample: at most ``PER_CLASS`` labelled texts of each class,
of at most ``MOST_CHARS`` characters. Scoring reads whole texts.
"""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.llm.ngrams import gram_hashes
from transitlake.llm.sampling import held_out, sample_per_class

LENGTHS = (3, 4, 5)
PER_CLASS = 1500
MOST_CHARS = 20_000
FEATURES = 1024
LEAST_TEXTS = 5
PENALTY = 1.0
TABLE_BITS = 20


class ToxicityModel(NamedTuple):
    """N-gram hashes, their weights (ratio times coefficient) and the constant term."""

    grams: bytes
    weights: bytes
    constant: float


def _ratios(own: np.ndarray, total: int) -> np.ndarray:
    return (own + 1.0) / (total + 1.0)


def fit_toxicity(texts: list[str], toxic: list[int], prior: float | None = None) -> ToxicityModel:
    """A model from labelled texts. ``prior`` is the share of toxic texts to expect, by default that of the sample.

    With one class only, the score is constant: that class's label.
    """
    labels = np.array(toxic, bool)
    if not len(labels) or labels.all() or not labels.any():
        return ToxicityModel(b"", b"", 20.0 if len(labels) and labels.all() else -20.0)
    grams = [np.unique(gram_hashes(text, LENGTHS)) for text in texts]
    everything, counts = np.unique(np.concatenate(grams), return_counts=True)
    frequent = everything[counts >= LEAST_TEXTS]
    counts = counts[counts >= LEAST_TEXTS]
    bad = np.zeros(len(frequent), np.int64)
    for own, is_toxic in zip(grams, labels):
        if is_toxic and len(frequent):
            at = np.minimum(np.searchsorted(frequent, own), len(frequent) - 1)
            bad[at[frequent[at] == own]] += 1
    good = counts - bad
    ratio = np.log(_ratios(bad, labels.sum()) / _ratios(good, (~labels).sum()))
    certainty = np.abs(ratio) / np.sqrt(1 / (bad + 1) + 1 / (good + 1))
    order = np.argsort(-certainty, kind="stable")
    _, first = np.unique(frequent[order] >> np.uint32(32 - TABLE_BITS), return_index=True)
    chosen = np.sort(order[np.sort(first)[:FEATURES]])
    frequent, ratio = frequent[chosen], ratio[chosen]
    present = np.stack([np.isin(frequent, own, assume_unique=True) for own in grams]) * ratio
    x = np.hstack([present, np.ones((len(labels), 1))])
    weights, penalty = np.zeros(x.shape[1]), np.append(np.full(len(frequent), PENALTY), 1e-6)
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - labels) + penalty * weights
        step = np.linalg.solve((x.T * (p * (1 - p) + 1e-6)) @ x + np.diag(penalty), slope)
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    share = labels.mean()
    prior = min(max(share if prior is None else prior, 1e-3), 1 - 1e-3)
    shift = np.log(prior / (1 - prior)) - np.log(share / (1 - share))
    return ToxicityModel(frequent.astype("<u4").tobytes(), (weights[:-1] * ratio).astype("<f8").tobytes(), float(weights[-1] + shift))


@lru_cache(maxsize=2)
def _table(model: ToxicityModel) -> tuple[np.ndarray, np.ndarray]:
    """N-gram hash and weight by the hash's top bits."""
    grams, weights = np.frombuffer(model.grams, "<u4"), np.frombuffer(model.weights, "<f8")
    keys, values = np.zeros(1 << TABLE_BITS, np.uint32), np.zeros(1 << TABLE_BITS)
    slots = grams >> np.uint32(32 - TABLE_BITS)
    keys[slots], values[slots] = grams, weights
    return keys, values


def toxicity_scores(texts: list[str | None], model: ToxicityModel) -> list[float]:
    """Score of every text, 0 to 1; null and empty texts get that of a text without any known n-gram."""
    keys, values = _table(model)
    out = []
    for text in texts:
        grams = gram_hashes(text or "", LENGTHS)
        known = np.unique(grams[keys[grams >> np.uint32(32 - TABLE_BITS)] == grams])
        total = model.constant + values[known >> np.uint32(32 - TABLE_BITS)].sum()
        out.append(float(1 / (1 + np.exp(-np.clip(total, -30, 30)))))
    return out


def toxicity_of(text: Column | str, model: ToxicityModel) -> Column:
    """Toxicity score (0 to 1) of a text column."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(toxicity_scores(texts.to_pylist(), model), pa.float64())

    return score(text)


def learn_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """A model from ``labels`` (doc_id, toxic) and the texts of ``docs``, on a bounded sample of both classes."""
    labels = labels.where("toxic is not null and doc_id is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    prior = labels.agg(F.avg("toxic")).first()[0]
    usable = docs.where(F.char_length("text").between(1, MOST_CHARS)).select("doc_id", "text")
    some = F.broadcast(sample_per_class(labels, "toxic", PER_CLASS))
    rows = sorted(usable.join(some, "doc_id").select("doc_id", "toxic", "text").collect())
    return fit_toxicity([r["text"] for r in rows], [r["toxic"] for r in rows], prior)


def toxicity_job(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity score of every document, learned from the labels of four fifths of the documents."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    model = learn_toxicity(docs, labels.where(~held_out()))
    scored = docs.select("doc_id", held_out().alias("held_out"), toxicity_of("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
