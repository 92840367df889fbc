"""Nearest stop of each position among the stops of the position's own line.

No pair table of positions × stops is built. Candidate stops are packed into
small arrays and the distance minimum is taken inside the JVM with higher-order
functions:

* without a radius, the array holds all stops of the line (bounded by the
  length of a route, not by the data);
* with a radius, the stops are indexed by grid cell: every stop is listed in
  its cell and the eight neighbours, cells being at least ``radius`` wide, and
  each position only looks at the array of its own (line, cell). Joining on
  (line, cell) also spreads a busy line over many join keys.

The index is built from the route catalogue, which grows with the network and
not with the number of positions. Its entries are counted first: up to
``max_broadcast`` entries it is broadcast, so the positions are never
shuffled; beyond that the join shuffles both sides on (line[, cell]).

Ties in distance go to the smallest stop key, by code point.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlake.functions.geo import grid_cell, grid_row, haversine_m

# Largest number of index entries (stop listings) broadcast to the positions.
MAX_BROADCAST_ENTRIES = 1_000_000


def _candidate_struct(cands: DataFrame, lat: str, lon: str, key_cols: list[str], payload: list[str]) -> Column:
    cols = [F.col(lat).cast("double").alias("_lat"), F.col(lon).cast("double").alias("_lon")]
    cols += [F.col(c).alias(c) for c in key_cols + [p for p in payload if p not in key_cols]]
    return F.struct(*cols)


def _pick(
    arr: Column, plat: Column, plon: Column, key_cols: list[str], payload: list[str], radius_m, accept=None
) -> Column:
    """Smallest (distance, key…) struct of the array; NULL if none qualifies."""
    extra = [p for p in payload if p not in key_cols]
    if accept is not None:
        arr = F.filter(arr, accept)

    def scored(c):
        d = haversine_m(plat, plon, c.getField("_lat"), c.getField("_lon"))
        return F.struct(d.alias("distance_m"), *[c.getField(k).alias(k) for k in key_cols + extra])

    scored_arr = F.transform(arr, scored)
    if radius_m is not None:
        scored_arr = F.filter(scored_arr, lambda s: s.getField("distance_m") <= F.lit(float(radius_m)))
    return F.array_min(scored_arr)


def _sized(index: DataFrame, entries: int, max_broadcast: int | None) -> DataFrame:
    """The index, marked for broadcast when its counted entries are within the limit."""
    limit = MAX_BROADCAST_ENTRIES if max_broadcast is None else max_broadcast
    return F.broadcast(index) if entries <= limit else index


def nearest_on_line(
    points: DataFrame,
    candidates: DataFrame,
    *,
    point_line: str,
    point_lat: str,
    point_lon: str,
    cand_line: str,
    cand_lat: str,
    cand_lon: str,
    key_cols: list[str],
    payload: list[str] = (),
    radius_m: float | None = None,
    keep_unmatched: bool = False,
    max_broadcast: int | None = None,
    accept: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """``points`` plus ``distance_m`` and the key/payload columns of their nearest candidate.

    Points without any candidate (within ``radius_m`` when given) are dropped,
    or kept with NULLs when ``keep_unmatched``. Points and candidates with NULL
    coordinates never match. ``accept`` is a condition on a candidate (its key and
    payload fields) and the point's columns, for instance that the stop existed
    on the day of the point.
    """
    how = "left" if keep_unmatched else "inner"
    payload = list(payload)
    cands = candidates.where(F.col(cand_lat).isNotNull() & F.col(cand_lon).isNotNull())
    pts = points if keep_unmatched else points.where(F.col(point_lat).isNotNull() & F.col(point_lon).isNotNull())
    cstruct = _candidate_struct(cands, cand_lat, cand_lon, key_cols, payload)

    if radius_m is None:
        index = cands.groupBy(F.col(cand_line).alias("_line")).agg(F.collect_list(cstruct).alias("_cands"))
        index = _sized(index, cands.count(), max_broadcast)
        joined = pts.join(index, pts[point_line] == index["_line"], how)
    else:
        row = grid_row(F.col(cand_lat).cast("double"), radius_m)
        offsets = F.array(*[F.lit(i) for i in (-1, 0, 1)])
        spread = cands.select(
            F.col(cand_line).alias("_line"), F.explode(F.transform(offsets, lambda o: row + o)).alias("_cy"), cstruct.alias("_c")
        ).withColumn("_own", grid_cell(F.col("_cy"), F.col("_c._lon"), radius_m)).select(
            "_line", "_cy", F.explode(F.transform(offsets, lambda o: F.col("_own") + o)).alias("_cx"), "_c"
        )
        index = spread.groupBy("_line", "_cy", "_cx").agg(F.collect_list("_c").alias("_cands"))
        index = _sized(index, 9 * cands.count(), max_broadcast)
        pts = pts.withColumn("_py", grid_row(F.col(point_lat).cast("double"), radius_m))
        pts = pts.withColumn("_px", grid_cell(F.col("_py"), F.col(point_lon).cast("double"), radius_m))
        joined = pts.join(
            index,
            (pts[point_line] == index["_line"]) & (pts["_py"] == index["_cy"]) & (pts["_px"] == index["_cx"]),
            how,
        )

    best = _pick(
        F.col("_cands"), F.col(point_lat).cast("double"), F.col(point_lon).cast("double"), key_cols, payload, radius_m, accept
    )
    out = joined.withColumn("_best", best)
    if not keep_unmatched:
        out = out.where(F.col("_best").isNotNull())
    extra = [p for p in payload if p not in key_cols]
    return out.select(
        *[F.col(c) for c in points.columns],
        F.col("_best.distance_m").alias("distance_m"),
        *[F.col(f"_best.{k}").alias(f"near_{k}") for k in key_cols + extra],
    )
