"""Bounded samples of labelled rows for fitting classifiers, and the held-out split."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FOLDS = 5


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fifth of the documents that no classifier learns from; a null id is held out."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % FOLDS == 0, F.lit(True))


def sample_per_class(rows: DataFrame, label: str, most: int, key: str = "doc_id") -> DataFrame:
    """At most ``most`` rows of every value of ``label``: those with the least hash of ``key``.

    The rows of each class are thinned by hash to about the wanted number first,
    so a class of any size is never sorted as a whole. Expects few classes.
    """
    counts = {r[label]: r["n"] for r in rows.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    if not counts:
        return rows.limit(0)
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, (1.5 * most + 50) / n))])
    order = F.xxhash64(F.lit("sample"), key)
    thinned = rows.where((F.shiftrightunsigned(order, 11) / float(1 << 53)) < F.element_at(share, F.col(label)))
    place = F.row_number().over(Window.partitionBy(label).orderBy(order, key))
    return thinned.withColumn("_place", place).where(F.col("_place") <= most).drop("_place")
