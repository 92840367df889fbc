"""Replay of the stored history: where every vehicle was at regular moments, also between its reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.functions.times import add_seconds, day_start, ntz, report_time_text, seconds_between, to_py_local
from transitlake.operators.series import previous_in_series
from transitlake.plans.history import POSITION_DEDUP_SQL, position_dedup, time_range_hint
from transitlake.sources import feeds, workspace

DAY_S = 86400


def frames_between(after: Column, until: Column, step_s: int) -> Column:
    """Array of the multiples of ``step_s`` from midnight that lie after ``after`` and not after ``until``."""

    def of_day(day: Column) -> Column:
        midnight = day.cast("timestamp_ntz")
        last = F.floor(F.least(seconds_between(midnight, until), F.lit(DAY_S - 1.0)) / step_s)
        first = F.greatest(F.floor(seconds_between(midnight, after) / step_s) + 1, F.lit(0))
        numbers = F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<bigint>"))
        return F.transform(numbers, lambda n: add_seconds(midnight, n * step_s))

    return F.flatten(F.transform(F.sequence(F.to_date(after), F.to_date(until)), of_day))


def history_playback(positions: DataFrame, start=None, end=None, step_s: int = 60, max_gap_s: float = 600) -> DataFrame:
    """Position of every vehicle at each frame from ``start`` to ``end`` (both included; default: all).

    Between two reports at most ``max_gap_s`` apart a vehicle moves evenly; in a
    longer gap it has no row. Line and brigade are those of the report before.
    """
    margin = dt.timedelta(seconds=max_gap_s)
    lower = None if start is None else report_time_text(to_py_local(start) - margin)
    upper = None if end is None else report_time_text(to_py_local(end) + margin)
    near = time_range_hint(positions, lower, upper)
    place = ["event_time", "Lines", "Brigade", "Lat", "Lon"]
    located = position_dedup(near).where("Lat is not null and Lon is not null and not (Lat = 0 and Lon = 0)")
    located = located.withColumn("Lat", F.col("Lat").cast("double")).withColumn("Lon", F.col("Lon").cast("double"))
    located = workspace.materialize(located.select("VehicleNumber", *place))
    pairs = previous_in_series(located, ["VehicleNumber"], "event_time", place, F.to_date("event_time"), out="p")
    gap = seconds_between(F.col("p.event_time"), F.col("event_time"))
    # A report that follows none, or a long gap, stands for its own second alone.
    after = F.when(gap <= float(max_gap_s), F.col("p.event_time")).otherwise(add_seconds("event_time", -1))
    frames = pairs.withColumn("frame", F.explode(frames_between(after, F.col("event_time"), step_s)))
    exact = F.col("frame") == F.col("event_time")
    done = seconds_between(F.col("p.event_time"), F.col("frame")) / gap

    def between(c: str) -> Column:
        return F.when(exact, F.col(c)).otherwise(F.col(f"p.{c}") + (F.col(c) - F.col(f"p.{c}")) * done).alias(c)

    rows = frames.select(
        "frame", "VehicleNumber", F.when(exact, F.col("Lines")).otherwise(F.col("p.Lines")).alias("line"),
        F.when(exact, F.col("Brigade")).otherwise(F.col("p.Brigade")).alias("brigade"), between("Lat"), between("Lon"),
    )
    if start is not None:
        rows = rows.where(F.col("frame") >= ntz(start))
    return rows if end is None else rows.where(F.col("frame") <= ntz(end))


def history_playback_job(spark: SparkSession, tables: str, start=None, end=None, step_s: int = 60,
                         max_gap_s: float = 600) -> DataFrame:
    return history_playback(feeds.position_log(spark, tables), start, end, step_s, max_gap_s)


# Reference SQL (DuckDB) of the query above, with its default parameters.

HISTORY_PLAYBACK_SQL = f"""WITH located AS (
  SELECT VehicleNumber, event_time, Lines, Brigade, CAST(Lat AS DOUBLE) AS Lat, CAST(Lon AS DOUBLE) AS Lon
  FROM ({POSITION_DEDUP_SQL}) WHERE Lat IS NOT NULL AND Lon IS NOT NULL AND NOT (Lat = 0 AND Lon = 0)
),
pairs AS (
  SELECT *, lead(event_time) OVER w AS next_time, lead(Lat) OVER w AS next_lat, lead(Lon) OVER w AS next_lon
  FROM located WINDOW w AS (PARTITION BY VehicleNumber ORDER BY event_time)
),
minutes AS (
  SELECT *, unnest(generate_series(date_trunc('minute', event_time),
                                   CASE WHEN epoch(next_time) - epoch(event_time) <= 600 THEN next_time ELSE event_time END,
                                   INTERVAL 1 MINUTE)) AS frame
  FROM pairs
)
SELECT frame, VehicleNumber, Lines AS line, Brigade AS brigade,
       CASE WHEN frame = event_time THEN Lat
            ELSE Lat + (next_lat - Lat) * (epoch(frame) - epoch(event_time)) / (epoch(next_time) - epoch(event_time)) END AS Lat,
       CASE WHEN frame = event_time THEN Lon
            ELSE Lon + (next_lon - Lon) * (epoch(frame) - epoch(event_time)) / (epoch(next_time) - epoch(event_time)) END AS Lon
FROM minutes WHERE frame >= event_time AND (frame = event_time OR frame < next_time)"""
