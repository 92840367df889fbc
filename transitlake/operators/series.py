"""Scans along ordered series (previous row, latest earlier marked row) that
stay parallel when one series holds a large share of all rows.

A plain window ``partitionBy(series).orderBy(order)`` puts a whole series in
one task. Here each series is cut into buckets of the order column: the window
runs per (series, bucket), and only the first row of a bucket needs a value
from earlier buckets, taken from a one-row-per-bucket summary that is scanned
per series. Buckets are small tables; the rows themselves never gather in one
task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


KEYS = ["_series", "_bucket"]
# Rows that a task of a scan sorts at once, if keys are even.
ROWS_PER_TASK = 500_000
# Up to so many parts, a shuffle writes rows to files as they come instead of collecting them in memory first.
DIRECT_PARTS = 200


def spread(df: DataFrame, rows: int, *keys: str, per_task: int | None = None) -> DataFrame:
    """``df`` with equal ``keys`` together, in so many parts that a longer table means more tasks, not larger ones.

    ``rows`` is the number of rows, or more. The shuffles that Spark plans by
    itself have a fixed number of parts, whose sorts grow with the table. A part
    has ``per_task`` rows, or up to four times as many where that saves the
    shuffle from collecting rows.
    """
    parts = math.ceil(rows / (per_task or ROWS_PER_TASK))
    if parts > DIRECT_PARTS:
        parts = max(DIRECT_PARTS, math.ceil(parts / 4))
    return df.repartition(max(df.sparkSession.sparkContext.defaultParallelism, parts), *keys)


def _keyed(df: DataFrame, series: list[str], bucket: Column) -> DataFrame:
    """``df`` with the series columns as one struct and the bucket.

    Structs are never null and are equal if their fields are, nulls included,
    so the carry joins on plain equality and reuses the window's partitioning.
    """
    return df.withColumn("_series", F.struct(*series)).withColumn("_bucket", bucket)


def previous_in_series(
    df: DataFrame, series: list[str], order: str, values: list[str], bucket: Column, out: str = "prev",
    rows: int | None = None,
) -> DataFrame:
    """Adds ``out`` = struct of ``values`` at the previous row of the series by ``order``
    (NULL for the first row of a series). ``order`` must be unique within a series
    and ``bucket`` never NULL. If ``rows``, the number of rows, is given, the number of tasks follows it.
    """
    b = _keyed(df, series, bucket)
    vals = F.struct(*[F.col(v) for v in values])
    placed = b if rows is None else spread(b, rows, *KEYS)
    inner = placed.withColumn("_lag", F.lag(vals).over(Window.partitionBy(*KEYS).orderBy(order)))
    last = b.groupBy(*KEYS).agg(F.max_by(vals, F.col(order)).alias("_last"))
    carry = last.select(
        *KEYS, F.lag("_last").over(Window.partitionBy("_series").orderBy("_bucket")).alias("_carry")
    )
    joined = inner.join(carry, KEYS, "left")
    return joined.withColumn(out, F.coalesce("_lag", "_carry")).drop("_lag", "_carry", *KEYS)


def latest_marked_before(
    df: DataFrame, series: list[str], order: str, mark: str, value: str, bucket: Column, out: str,
    rows: int | None = None,
) -> DataFrame:
    """Adds ``out`` = ``value`` at the latest row strictly before each row (by ``order``)
    whose boolean column ``mark`` is true; NULL when there is none. ``rows`` as in :func:`previous_in_series`.
    """
    b = _keyed(df, series, bucket)
    marked = F.when(F.col(mark), F.struct(F.col(value).alias("v")))
    before = Window.partitionBy(*KEYS).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    placed = b if rows is None else spread(b, rows, *KEYS)
    inner = placed.withColumn("_in", F.last(marked, ignorenulls=True).over(before))
    summary = b.groupBy(*KEYS).agg(F.max_by(marked, F.when(F.col(mark), F.col(order))).alias("_last"))
    earlier = Window.partitionBy("_series").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(*KEYS, F.last("_last", ignorenulls=True).over(earlier).alias("_carry"))
    joined = inner.join(carry, KEYS, "left")
    return joined.withColumn(out, F.coalesce("_in", "_carry").getField("v")).drop("_in", "_carry", *KEYS)
