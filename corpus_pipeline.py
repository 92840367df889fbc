"""From raw documents to a tokenised training mix, stage by stage.

``STAGES`` lists the stages in order. Each takes ``(spark, docs, tables)``, where
``docs`` is what the stage before it kept, and returns a DataFrame; all but the
last return the columns of ``documents``. ``run`` applies them to the
``documents`` table of a folder and stores every stage's result, so a failed
run can be looked into stage by stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.llm import bpe, exact_dedup, language, mixing, similar
from transitlake.llm.store import in_short_batches, quoted, stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents without a recognisable language: null texts and texts without any letter.

    A missing ``lang`` is filled with the language found.
    """
    in_short_batches(spark)
    model = language.fit_languages(docs)
    whole = F.struct(*map(quoted, docs.columns)).alias("row")
    found = docs.select(whole, language.language_of("text", model)["lang_pred"].alias("found"))
    has_letter = F.lit(not model.languages) & F.col("row.text").rlike(r"\p{L}")
    found = found.where((F.col("found") != language.UNKNOWN) | has_letter)
    known = F.when(F.col("found") != language.UNKNOWN, F.col("found"))
    return found.withColumn("row", F.col("row").withField("lang", F.coalesce("row.lang", known))).select("row.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one of every group of identical texts."""
    return exact_dedup.without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one of every group of documents that share four fifths of their five-word sequences."""
    in_short_batches(spark)
    return similar.without_near_copies(docs, words=5, percent=80)


def mix_by_source(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Take documents from each source by its target weight, some more than once."""
    return mixing.mixed_documents(docs)


def tokenise(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Add the token ids of every text and their number."""
    in_short_batches(spark)
    return bpe.encode_documents(docs, bpe.read_ranks())


STAGES = [
    ("language", keep_known_languages),
    ("exact-copies", drop_exact_copies),
    ("near-copies", drop_near_copies),
    ("source-mix", mix_by_source),
    ("tokens", tokenise),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """The tokenised mix of the ``documents`` in ``tables``."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), f"corpus-{name}")
    return docs
