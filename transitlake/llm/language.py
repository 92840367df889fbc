"""The language of a text, by string kernels.

The kernel of two texts is the number of character n-grams (1 to 4 characters,
hashed into 16,384 slots) that occur in both, divided by the root of the
product of their own numbers. A few texts per language serve as landmarks; the
Nystroem method turns kernel values against them into features, and a kernel
ridge regression per language against the rest gives a value for each language.
Texts are scored in batches with two matrix products: texts by landmarks, then
landmarks by languages.

The model is fitted on a bounded sample: at most ``PER_LANGUAGE`` labelled
texts of each language, of which only the n-gram marks (2 KB each) leave the
executors.
"""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from transitlake.llm.ngrams import gram_hashes
from transitlake.llm.sampling import held_out, sample_per_class

LENGTHS = (1, 2, 3, 4)
SLOT_BITS = 14
PER_LANGUAGE = 400
LANDMARKS_PER_LANGUAGE = 32
RIDGE = 1e-2
BATCH = 256
UNKNOWN = "und"

LETTER = regex.compile(r"\p{L}")


class LanguageModel(NamedTuple):
    """Learned languages, the packed n-gram marks of the landmarks, and landmark weights per language."""

    languages: tuple[str, ...]
    landmarks: bytes
    weights: bytes


def _mark(row: np.ndarray, text: str) -> None:
    row[gram_hashes(text, LENGTHS) >> np.uint32(32 - SLOT_BITS)] = 1


def _kernel(texts: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
    sizes = np.sqrt(np.maximum(texts.sum(axis=1), 1))[:, None] * np.sqrt(np.maximum(landmarks.sum(axis=1), 1))
    return texts @ landmarks.T / sizes


def _unpacked(marks: bytes) -> np.ndarray:
    bits = np.frombuffer(marks, np.uint8).reshape(-1, (1 << SLOT_BITS) // 8)
    return np.unpackbits(bits, axis=1).astype(np.float32)


def gram_marks(text: Column | str) -> Column:
    """Which n-gram slots a text uses, packed as bits."""

    @F.arrow_udf("binary")
    def marks(texts: pa.Array) -> pa.Array:
        out = []
        for text in texts.to_pylist():
            row = np.zeros(1 << SLOT_BITS, np.uint8)
            _mark(row, text or "")
            out.append(np.packbits(row).tobytes())
        return pa.array(out, pa.binary())

    return marks(text)


def fit_languages(docs: DataFrame, text: str = "text", label: str = "lang") -> LanguageModel:
    """A model from a bounded sample of the rows with text and label; without such rows it knows no language."""
    known = docs.where(F.col(label).isNotNull() & F.col(text).rlike(r"\p{L}")).select("doc_id", text, label)
    sample = sample_per_class(known, label, PER_LANGUAGE).select("doc_id", label, gram_marks(text).alias("marks"))
    rows = sorted(sample.collect(), key=lambda r: (r[label], r["doc_id"] is None, r["doc_id"] or 0, r["marks"]))
    if not rows:
        return LanguageModel((), b"", b"")
    labels = np.array([r[label] for r in rows])
    languages = np.unique(labels)
    marks = _unpacked(b"".join(r["marks"] for r in rows))
    chosen = np.concatenate([np.flatnonzero(labels == one)[:LANDMARKS_PER_LANGUAGE] for one in languages])
    values, vectors = np.linalg.eigh(_kernel(marks[chosen], marks[chosen]).astype(np.float64))
    root = vectors / np.sqrt(np.maximum(values, 1e-6))
    features = _kernel(marks, marks[chosen]) @ root
    targets = np.where(labels[:, None] == languages, 1.0, -1.0)
    balance = (1 / np.unique(labels, return_counts=True)[1])[np.searchsorted(languages, labels)][:, None]
    ridge = RIDGE * np.eye(len(chosen)) * balance.sum() / len(languages)
    weights = root @ np.linalg.solve(features.T @ (features * balance) + ridge, features.T @ (targets * balance))
    packed = np.packbits(marks[chosen].astype(np.uint8), axis=1).tobytes()
    return LanguageModel(tuple(map(str, languages)), packed, weights.astype("<f4").tobytes())


@lru_cache(maxsize=2)
def _arrays(model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    return _unpacked(model.landmarks), np.frombuffer(model.weights, "<f4").reshape(-1, len(model.languages))


def identify(texts: list[str | None], model: LanguageModel) -> list[tuple[str, float]]:
    """Language and score of every text; ``und`` and 0 for null texts, texts without a letter, or an empty model."""
    out = [(UNKNOWN, 0.0)] * len(texts)
    open_ = [i for i, text in enumerate(texts) if text and model.languages and LETTER.search(text)]
    for at in range(0, len(open_), BATCH):
        own = open_[at : at + BATCH]
        marks = np.zeros((len(own), 1 << SLOT_BITS), np.float32)
        for row, i in zip(marks, own):
            _mark(row, texts[i])
        landmarks, weights = _arrays(model)
        values = _kernel(marks, landmarks) @ weights
        best = values.argmax(axis=1)
        scores = np.clip((values[np.arange(len(own)), best] + 1) / 2, 0, 1)
        for i, language, score in zip(own, best.tolist(), scores.tolist()):
            out[i] = (model.languages[language], score)
    return out


def language_of(text: Column | str, model: LanguageModel) -> Column:
    """Struct of ``lang_pred`` and ``score`` (0 to 1) for a text column.

    It is declared nondeterministic, though it is not: otherwise Spark copies it
    into a filter on the result and scores every text twice.
    """
    fields = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]

    @F.arrow_udf(T.StructType(fields))
    def predict(texts: pa.Array) -> pa.Array:
        languages, scores = zip(*identify(texts.to_pylist(), model)) if len(texts) else ((), ())
        return pa.StructArray.from_arrays(
            [pa.array(languages, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"]
        )

    return predict.asNondeterministic()(text)


def language_id_job(spark: SparkSession, tables: str) -> DataFrame:
    """Predicted language of every document, learned from the labelled four fifths of the documents."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    model = fit_languages(docs.where(~held_out()))
    found = docs.select("doc_id", held_out().alias("held_out"), language_of("text", model).alias("found"))
    return found.select("doc_id", "held_out", "found.*")
