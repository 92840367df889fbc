"""Rank percentiles: the element at 0-based index ``floor(q/100 * n)`` of the
ascending values of a group, without interpolation.

Neither ``percentile_disc`` nor ``percentile_cont`` follows this index rule,
so it is computed exactly from value counts:

1. ``(group, value) -> count`` with a map-side partial aggregation, so
   repeated values (ages, delays in whole seconds) collapse before the shuffle;
2. a running sum over the distinct values of each group gives every value its
   index range ``[start, end)``;
3. each requested ``q`` lands in exactly one range.

No group is ever collected into a list, and the window sees distinct values
only. The index is computed in double arithmetic (``q / 100`` first), as the
rule is stated: for n = 2920 and q = 35 it is 1021.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ranked_counts(df: DataFrame, value: str, by: list[str] = (), keep_nulls: bool = False) -> DataFrame:
    """Distinct non-null values of each group with ``_c`` = their count, ``_end`` = the
    running count up to and including them in ascending order, and ``n`` = the group size.

    With ``keep_nulls`` a group's nulls stay as a row of count 0, so that groups without values stay too.
    """
    by = list(by)
    known = df if keep_nulls else df.where(F.col(value).isNotNull())
    counts = known.groupBy(*by, value).agg(F.count(value).alias("_c"))
    running = Window.partitionBy(*by).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*by)
    return counts.select(
        *by, value, "_c",
        F.sum("_c").over(running).alias("_end"),
        F.sum("_c").over(whole).alias("n"),
    )


def rank_index(q) -> Column:
    """0-based index of percentile ``q`` in a group of ``n`` values: floor(q/100 * n) in double arithmetic."""
    return F.floor((F.lit(float(q)) / F.lit(100.0)) * F.col("n"))


def holds_rank(q) -> Column:
    """True on the ranked-counts row whose index range holds percentile ``q``."""
    i = rank_index(q)
    return (i >= F.col("_end") - F.col("_c")) & (i < F.col("_end"))


def rank_percentiles(df: DataFrame, value: str, qs, by: list[str] = ()) -> DataFrame:
    """Long form: one row per (by…, q) of a group with values: ``by…, q, <value>, n``."""
    by = list(by)
    ranged = ranked_counts(df, value, by)
    targets = F.array(*[F.struct(F.lit(int(q)).alias("q"), rank_index(q).alias("i")) for q in qs])
    hits = F.filter(
        targets, lambda t: (t.getField("i") >= F.col("_end") - F.col("_c")) & (t.getField("i") < F.col("_end"))
    )
    return ranged.select(*by, value, "n", F.explode(hits).alias("_t")).select(
        *by, F.col("_t.q").alias("q"), value, "n"
    )


def approx_percentiles(df: DataFrame, value: str, qs, by: list[str], accuracy: int = 10000) -> DataFrame:
    """``percentile_approx`` per group (rank error about 1/accuracy of n), exact n; long form.

    The function returns the value below the asked rank where q percent of n is
    a whole number, so the share is raised by a billionth.
    """
    fractions = F.array(*[F.lit(min(1.0, float(q) / 100.0 + 1e-9)) for q in qs])
    agg = df.where(F.col(value).isNotNull()).groupBy(*by).agg(
        F.percentile_approx(value, fractions, accuracy).alias("_v"), F.count(F.lit(1)).alias("n")
    )
    qarr = F.array(*[F.lit(int(q)) for q in qs])
    return agg.select(*by, "n", F.posexplode(F.arrays_zip(qarr.alias("q"), F.col("_v").alias("v"))).alias("_i", "_z")).select(
        *by, F.col("_z.q").alias("q"), "n", F.col("_z.v").alias(value)
    )
