"""Questions about the stored position history (``position_log``): how many
vehicles ran over time, where a vehicle was at a past moment, its track, and
how often its reports really change.

The history stores every poll's copy of an unchanged vehicle, so most queries
first collapse rows to one per (vehicle, report time). Aggregations are split
in levels with map-side combines (row → vehicle report → window), never a
``count(distinct)`` expansion and never a collected list.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from transitlake.functions.text import trimmed
from transitlake.functions.times import (
    FEED_TZ, add_seconds, day_start, hour_start, instant_of_local, ntz, parse_report_time, report_time_text, seconds_between, to_py_local,
)
from transitlake.functions.geo import haversine_m
from transitlake.operators.percentiles import holds_rank, rank_index, rank_percentiles, ranked_counts
from transitlake.operators.series import previous_in_series, spread
from transitlake.sources import decode, feeds, workspace
from transitlake.plans import sql_fragments as _q

POSITION_COLS = feeds.POSITION_FIELDS
DEFAULT_AS_OF = "2025-03-03 08:00:00"
REPORT_ORDER = ["Lines", "Brigade", "Lat", "Lon"]
# Stored rows that a task searches for repeated reports.
STORED_ROWS_PER_TASK = 1_000_000


def with_event_time(positions: DataFrame) -> DataFrame:
    return positions.withColumn("event_time", parse_report_time("Time"))


def position_event_time(positions: DataFrame) -> DataFrame:
    """Every stored row with ``event_time`` and ``parsed``; no row is dropped."""
    return with_event_time(positions).select(
        *POSITION_COLS, "event_time", F.col("event_time").isNotNull().alias("parsed")
    )


def reports(positions: DataFrame) -> DataFrame:
    """Rows with a trimmed, non-empty vehicle number and a parsed event time."""
    return with_event_time(positions).withColumn("VehicleNumber", trimmed("VehicleNumber")).where(
        F.col("VehicleNumber").isNotNull() & F.col("event_time").isNotNull()
    )


def time_range_hint(positions: DataFrame, lower: str | None, upper: str | None) -> DataFrame:
    """Redundant bounds on the raw ``Time`` text that the Parquet scan can use.

    For rows whose text has the report-time shape, text order is time order,
    so these bounds only drop rows the exact event-time filter drops anyway.
    """
    if lower is not None:
        positions = positions.where(F.col("Time") >= F.lit(lower))
    if upper is not None:
        positions = positions.where(F.col("Time") <= F.lit(upper))
    return positions


def window_start(event_time: str, width_min: int):
    """Start of the ``width_min`` window holding ``event_time``; windows are aligned to midnight."""
    day = day_start(event_time)
    secs = seconds_between(day, F.col(event_time))
    width = float(width_min * 60)
    return add_seconds(day, F.floor(secs / F.lit(width)) * F.lit(width))


def fleet_over_time(positions: DataFrame, width_min: int = 15) -> DataFrame:
    """Distinct vehicles and distinct (vehicle, time) reports per midnight-aligned window."""
    r = reports(positions).select("VehicleNumber", "event_time")
    r = r.withColumn("window_start", window_start("event_time", width_min))
    distinct_reports = r.select("window_start", "VehicleNumber", "event_time").distinct()
    per_vehicle = distinct_reports.groupBy("window_start", "VehicleNumber").agg(F.count(F.lit(1)).alias("n"))
    per_window = per_vehicle.groupBy("window_start").agg(
        F.count(F.lit(1)).alias("vehicles"), F.sum("n").cast("long").alias("reports")
    )
    return per_window.select(
        "window_start", add_seconds("window_start", width_min * 60).alias("window_end"), "vehicles", "reports"
    )


def fleet_by_line_hourly(positions: DataFrame) -> DataFrame:
    """Distinct vehicles and reports per line and hour."""
    r = reports(positions).where(F.col("Lines").isNotNull()).select(
        F.col("Lines").alias("line"), hour_start("event_time").alias("hour"),
        "VehicleNumber", "event_time",
    )
    distinct_reports = r.select("line", "hour", "VehicleNumber", "event_time").distinct()
    per_vehicle = distinct_reports.groupBy("line", "hour", "VehicleNumber").agg(F.count(F.lit(1)).alias("n"))
    return per_vehicle.groupBy("line", "hour").agg(
        F.count(F.lit(1)).alias("vehicles"), F.sum("n").cast("long").alias("reports")
    )


def _best_report():
    """Among rows of one (vehicle, time): the greatest (Lines, Brigade, Lat, Lon), NULLs lowest."""
    return F.max(F.struct(*REPORT_ORDER))


def history_as_of(positions: DataFrame, as_of, lookback_s: float = 600) -> DataFrame:
    """Each vehicle's latest report in ``(as_of - lookback_s, as_of]`` with its age."""
    upper = to_py_local(as_of)
    lower_text = report_time_text(upper - _dt.timedelta(seconds=lookback_s))
    hinted = time_range_hint(positions, lower_text, report_time_text(upper))
    r = reports(hinted).where(
        (F.col("event_time") > add_seconds(ntz(as_of), -float(lookback_s))) & (F.col("event_time") <= ntz(as_of))
    )
    best = r.groupBy("VehicleNumber").agg(
        F.max(F.struct("event_time", *REPORT_ORDER)).alias("b")
    )
    return best.select(
        "VehicleNumber", "b.Lines", "b.Brigade", "b.Lat", "b.Lon", "b.event_time",
        seconds_between(F.col("b.event_time"), ntz(as_of)).alias("age_s"),
    )


def vehicle_track(positions: DataFrame, vehicle: str, start, end) -> DataFrame:
    """Distinct reports of one vehicle with ``start <= event_time < end``."""
    hinted = time_range_hint(positions, report_time_text(start), report_time_text(end))
    r = with_event_time(hinted).where(
        (F.trim("VehicleNumber") == F.lit(vehicle))
        & (F.col("event_time") >= ntz(start)) & (F.col("event_time") < ntz(end))
    )
    return r.select("event_time", "Lines", "Brigade", "Lat", "Lon").distinct()


def position_dedup(positions: DataFrame) -> DataFrame:
    """One row per (vehicle, report time) with the number of stored copies.

    Choosing a report sorts the rows. They are dealt to tasks by their number
    first, so that no sort grows with the history or with the size of its files.
    """
    r = spread(reports(positions), positions.count(), "VehicleNumber", "event_time", per_task=STORED_ROWS_PER_TASK)
    per = r.groupBy("VehicleNumber", "event_time").agg(_best_report().alias("b"), F.count(F.lit(1)).alias("copies"))
    return per.select("VehicleNumber", "event_time", "b.Lines", "b.Brigade", "b.Lat", "b.Lon", "copies")


def vehicle_update_interval(positions: DataFrame) -> DataFrame:
    """Per vehicle: distinct report times, first and last, median and largest gap between them.

    The previous report of a vehicle is found per (vehicle, day) with a
    carry-over between days, so a vehicle's long history is not one task.
    """
    r = with_event_time(positions).where(F.col("VehicleNumber").isNotNull() & F.col("event_time").isNotNull())
    times = workspace.materialize(r.select("VehicleNumber", "event_time").distinct())
    bucket = F.to_date("event_time")
    prev = previous_in_series(times, ["VehicleNumber"], "event_time", ["event_time"], bucket, out="prev", rows=times.count())
    gaps = workspace.materialize(prev.select(
        "VehicleNumber", "event_time", seconds_between(F.col("prev.event_time"), F.col("event_time")).alias("gap_s")
    ))
    summary = gaps.groupBy("VehicleNumber").agg(
        F.count(F.lit(1)).alias("reports"), F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"), F.max("gap_s").alias("max_gap_s"),
    )
    median = rank_percentiles(gaps, "gap_s", [50], by=["VehicleNumber"]).select(
        "VehicleNumber", F.col("gap_s").alias("median_gap_s")
    )
    return summary.join(median, "VehicleNumber", "left").select(
        "VehicleNumber", "reports", "first_time", "last_time", "median_gap_s", "max_gap_s"
    )


_DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def position_history_profile(positions: DataFrame) -> DataFrame:
    """One row per stored column: count, mean and sample stddev of numeric readings, text and number range.

    All statistics come from a single aggregation pass (partial aggregates per
    task), then the one-row result is unpivoted.
    """
    aggs = []
    for name, dtype in positions.dtypes:
        c = F.col(name)
        if dtype in ("float", "double"):
            num = c.cast("double")
            text_min = text_max = F.lit(None).cast("string")
            num_min, num_max = F.min(num), F.max(num)
        else:
            t = F.trim(c)
            num = F.when(t.rlike(_DECIMAL_TEXT), t.try_cast("double"))
            text_min, text_max = F.min(c), F.max(c)
            num_min = num_max = F.lit(None).cast("double")
        aggs.append(
            F.struct(
                F.lit(name).alias("column_name"), F.count(c).alias("n"), F.avg(num).alias("mean"),
                F.stddev_samp(num).alias("stddev"), text_min.alias("min_text"), text_max.alias("max_text"),
                num_min.cast("double").alias("min_num"), num_max.cast("double").alias("max_num"),
            )
        )
    one = positions.agg(F.array(*aggs).alias("cols"))
    return one.select(F.inline("cols"))


# Longest gap between two reports that still gives a speed, and the speed counted as fast.
MAX_SEGMENT_S = 120
FAST_KMH = 80


def line_speed_hourly(positions: DataFrame, max_segment_s: float = MAX_SEGMENT_S, fast_kmh: float = FAST_KMH) -> DataFrame:
    """Speed of the fleet per line and hour from successive distinct reports of each vehicle.

    Reports are one per (vehicle, report time) as in :func:`position_dedup`.
    A segment joins a report to the vehicle's previous one when both have a
    position (not NULL, not 0/0) and they are at most ``max_segment_s``
    apart; its speed is the great-circle distance over the time. Segments
    count for the line and hour of their later report: segments, mean and
    median speed (rank rule), and the share faster than ``fast_kmh``.

    Speeds hardly repeat, so they are counted per band of 1 km/h first; only
    the band that holds the median is sorted, never a line's whole hour.
    """
    reps = workspace.materialize(position_dedup(positions).select("VehicleNumber", "event_time", "Lines", "Lat", "Lon"))
    prev = previous_in_series(reps, ["VehicleNumber"], "event_time", ["event_time", "Lat", "Lon"],
                              F.to_date("event_time"), out="p", rows=reps.count())
    located = (F.col("Lat").isNotNull() & F.col("Lon").isNotNull() & ~((F.col("Lat") == 0) & (F.col("Lon") == 0))
               & F.col("p.Lat").isNotNull() & F.col("p.Lon").isNotNull() & ~((F.col("p.Lat") == 0) & (F.col("p.Lon") == 0)))
    dt = seconds_between(F.col("p.event_time"), F.col("event_time"))
    segs = prev.where(
        F.col("Lines").isNotNull() & located & (dt > 0) & (dt <= F.lit(float(max_segment_s)))
    ).select(
        F.col("Lines").alias("line"), hour_start("event_time").alias("hour"),
        (haversine_m(F.col("p.Lat").cast("double"), F.col("p.Lon").cast("double"),
                     F.col("Lat").cast("double"), F.col("Lon").cast("double")) / dt * F.lit(3.6)).alias("speed_kmh"),
    )
    segs = workspace.materialize(segs.withColumn("band", F.floor("speed_kmh")))
    group = ["line", "hour"]
    bands = segs.groupBy(*group, "band").agg(
        F.count(F.lit(1)).alias("_c"), F.sum("speed_kmh").alias("total"),
        F.count_if(F.col("speed_kmh") > F.lit(float(fast_kmh))).alias("fast"),
    )
    whole = Window.partitionBy(*group)
    bands = bands.withColumn("n", F.sum("_c").over(whole)).withColumn("_end", F.sum("_c").over(whole.orderBy("band")))
    hours = bands.groupBy(*group).agg(
        F.max("n").alias("segments"),
        (F.sum("total") / F.max("n")).alias("mean_speed_kmh"),
        (F.sum("fast") / F.max("n")).alias("fast_share"),
        F.max(F.when(holds_rank(50), F.col("band"))).alias("band"),
        F.max(F.when(holds_rank(50), rank_index(50) - F.col("_end") + F.col("_c"))).alias("rank"),
    )
    middle = ranked_counts(segs.join(hours.select(*group, "band"), [*group, "band"]), "speed_kmh", group)
    return hours.join(middle, group).where((F.col("rank") >= F.col("_end") - F.col("_c")) & (F.col("rank") < F.col("_end"))).select(
        *group, "segments", "mean_speed_kmh", F.col("speed_kmh").alias("p50_speed_kmh"), "fast_share"
    )


def show_history_profile(positions: DataFrame, rows: int = 20) -> None:
    """Print the stored schema and the first rows, untruncated."""
    positions.printSchema()
    positions.show(rows, truncate=False)


def latest_position_per_vehicle(location_records: DataFrame, as_of, tz: str = FEED_TZ) -> DataFrame:
    """Last known report of every vehicle from all location records received up to ``as_of``."""
    recs = location_records.where(F.col("timestamp") <= instant_of_local(as_of, tz))
    fields = ["Lines", "Brigade", "Lat", "Lon", "VehicleNumber", "Time"]
    rows = decode.decode_positions(feeds.unique_records(recs), fields, unique=True).where(
        F.col("VehicleNumber").isNotNull() & F.col("event_time").isNotNull()
    )
    best = rows.groupBy("VehicleNumber").agg(
        F.max_by(
            F.struct("Lines", "Brigade", "Lat", "Lon", "event_time"),
            # Offsets count per Kafka partition, so the partition settles the last tie.
            F.struct("event_time", "timestamp", "offset", "pos", "partition"),
        ).alias("b")
    )
    return best.select("VehicleNumber", "b.Lines", "b.Brigade", "b.Lat", "b.Lon", "b.event_time")


# Jobs over a folder of tables.

def position_event_time_job(spark: SparkSession, tables: str) -> DataFrame:
    return position_event_time(feeds.position_log(spark, tables))


def fleet_over_time_job(spark: SparkSession, tables: str, width_min: int = 15) -> DataFrame:
    return fleet_over_time(feeds.position_log(spark, tables), width_min)


def fleet_by_line_hourly_job(spark: SparkSession, tables: str) -> DataFrame:
    return fleet_by_line_hourly(feeds.position_log(spark, tables))


def history_as_of_job(spark: SparkSession, tables: str, as_of=DEFAULT_AS_OF, lookback_s: float = 600) -> DataFrame:
    return history_as_of(feeds.position_log(spark, tables), as_of, lookback_s)


def vehicle_track_job(spark: SparkSession, tables: str, vehicle: str = "1157",
                      start="2025-03-03 06:00:00", end="2025-03-03 10:00:00") -> DataFrame:
    return vehicle_track(feeds.position_log(spark, tables), vehicle, start, end)


def vehicle_update_interval_job(spark: SparkSession, tables: str) -> DataFrame:
    return vehicle_update_interval(feeds.position_log(spark, tables))


def position_history_profile_job(spark: SparkSession, tables: str, show: bool = True) -> DataFrame:
    positions = feeds.position_log(spark, tables)
    if show:
        show_history_profile(positions)
    return position_history_profile(positions)


def line_speed_hourly_job(spark: SparkSession, tables: str) -> DataFrame:
    return line_speed_hourly(feeds.position_log(spark, tables))


def latest_position_per_vehicle_job(spark: SparkSession, tables: str, as_of="2025-03-05 12:01:00") -> DataFrame:
    return latest_position_per_vehicle(feeds.location_feed(spark, tables), as_of)


# Reference SQL (DuckDB) of the queries above, with their default parameters.


_REPORTS = f"""WITH {_q.POSITIONS},
reps AS (SELECT * FROM pos_rows WHERE vehicle IS NOT NULL AND event_time IS NOT NULL)"""
_BEST_REPORT = "Lines DESC NULLS LAST, Brigade DESC NULLS LAST, Lat DESC NULLS LAST, Lon DESC NULLS LAST"

POSITION_EVENT_TIME_SQL = f"""WITH {_q.POSITIONS}
SELECT Lines, Lon, VehicleNumber, Time, Lat, Brigade, event_time, event_time IS NOT NULL AS parsed FROM pos_rows"""

FLEET_OVER_TIME_SQL = f"""{_REPORTS},
w AS (
  SELECT vehicle, event_time,
         date_trunc('day', event_time)
           + to_seconds(CAST(floor((epoch(event_time) - epoch(date_trunc('day', event_time))) / 900) * 900 AS BIGINT))
           AS window_start
  FROM reps
)
SELECT window_start, window_start + INTERVAL 15 MINUTE AS window_end,
       count(DISTINCT vehicle) AS vehicles, count(DISTINCT (vehicle, event_time)) AS reports
FROM w GROUP BY window_start"""

FLEET_BY_LINE_HOURLY_SQL = f"""{_REPORTS}
SELECT Lines AS line, date_trunc('hour', event_time) AS hour,
       count(DISTINCT vehicle) AS vehicles, count(DISTINCT (vehicle, event_time)) AS reports
FROM reps WHERE Lines IS NOT NULL GROUP BY 1, 2"""

HISTORY_AS_OF_SQL = f"""{_REPORTS}
SELECT vehicle AS VehicleNumber, Lines, Brigade, Lat, Lon, event_time,
       epoch(TIMESTAMP '{DEFAULT_AS_OF}') - epoch(event_time) AS age_s
FROM (
  SELECT *, row_number() OVER (PARTITION BY vehicle ORDER BY event_time DESC, {_BEST_REPORT}) AS rn
  FROM reps
  WHERE event_time > TIMESTAMP '{DEFAULT_AS_OF}' - INTERVAL 600 SECOND AND event_time <= TIMESTAMP '{DEFAULT_AS_OF}'
) WHERE rn = 1"""

VEHICLE_TRACK_SQL = f"""WITH {_q.POSITIONS}
SELECT DISTINCT event_time, Lines, Brigade, Lat, Lon FROM pos_rows
WHERE trim(VehicleNumber) = '1157'
  AND event_time >= TIMESTAMP '2025-03-03 06:00:00' AND event_time < TIMESTAMP '2025-03-03 10:00:00'"""

POSITION_DEDUP_SQL = f"""{_REPORTS}
SELECT VehicleNumber, event_time, Lines, Brigade, Lat, Lon, copies FROM (
  SELECT vehicle AS VehicleNumber, event_time, Lines, Brigade, Lat, Lon,
         count(*) OVER (PARTITION BY vehicle, event_time) AS copies,
         row_number() OVER (PARTITION BY vehicle, event_time ORDER BY {_BEST_REPORT}) AS rn
  FROM reps
) WHERE rn = 1"""

VEHICLE_UPDATE_INTERVAL_SQL = f"""WITH {_q.POSITIONS},
times AS (SELECT DISTINCT VehicleNumber, event_time FROM pos_rows
          WHERE VehicleNumber IS NOT NULL AND event_time IS NOT NULL),
gaps AS (
  SELECT VehicleNumber, event_time,
         epoch(event_time) - epoch(lag(event_time) OVER (PARTITION BY VehicleNumber ORDER BY event_time)) AS gap_s
  FROM times
),
ranked AS (
  SELECT VehicleNumber, gap_s, row_number() OVER (PARTITION BY VehicleNumber ORDER BY gap_s) - 1 AS idx,
         count(*) OVER (PARTITION BY VehicleNumber) AS g
  FROM gaps WHERE gap_s IS NOT NULL
)
SELECT t.VehicleNumber, t.reports, t.first_time, t.last_time, m.gap_s AS median_gap_s, t.max_gap_s
FROM (SELECT VehicleNumber, count(*) AS reports, min(event_time) AS first_time, max(event_time) AS last_time,
             max(gap_s) AS max_gap_s FROM gaps GROUP BY VehicleNumber) t
LEFT JOIN (SELECT VehicleNumber, gap_s FROM ranked WHERE idx = CAST(floor(0.5 * g) AS BIGINT)) m USING (VehicleNumber)"""


def _profile_row(name: str, numeric: bool) -> str:
    if numeric:
        num = f"CAST({name} AS DOUBLE)"
        text = "CAST(NULL AS VARCHAR)"
        return (f"SELECT '{name}' AS column_name, count({name}) AS n, avg({num}) AS mean, stddev_samp({num}) AS stddev, "
                f"{text} AS min_text, {text} AS max_text, min({num}) AS min_num, max({num}) AS max_num FROM position_log")
    num = (f"CASE WHEN regexp_full_match(trim({name}), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') "
           f"THEN CAST(trim({name}) AS DOUBLE) END")
    return (f"SELECT '{name}' AS column_name, count({name}) AS n, avg({num}) AS mean, stddev_samp({num}) AS stddev, "
            f"min({name}) AS min_text, max({name}) AS max_text, CAST(NULL AS DOUBLE) AS min_num, "
            f"CAST(NULL AS DOUBLE) AS max_num FROM position_log")


POSITION_HISTORY_PROFILE_SQL = "\nUNION ALL\n".join(
    _profile_row(n, n in ("Lon", "Lat")) for n in POSITION_COLS
)

LATEST_POSITION_PER_VEHICLE_SQL = f"""WITH {_q.LOCATION}
SELECT VehicleNumber, Lines, Brigade, Lat, Lon, event_time FROM (
  SELECT *, row_number() OVER (PARTITION BY VehicleNumber
                               ORDER BY event_time DESC, timestamp DESC, "offset" DESC, pos DESC,
                                        partition DESC) AS rn
  FROM loc_rows
  WHERE VehicleNumber IS NOT NULL AND event_time IS NOT NULL
    AND {_q.local('timestamp')} <= TIMESTAMP '2025-03-05 12:01:00'
) WHERE rn = 1"""

LINE_SPEED_HOURLY_SQL = f"""{_REPORTS},
best AS (
  SELECT vehicle, event_time, Lines, Lat, Lon FROM (
    SELECT *, row_number() OVER (PARTITION BY vehicle, event_time ORDER BY {_BEST_REPORT}) AS rn FROM reps
  ) WHERE rn = 1
),
pairs AS (
  SELECT *, lag(event_time) OVER w AS p_time, lag(Lat) OVER w AS p_lat, lag(Lon) OVER w AS p_lon
  FROM best WINDOW w AS (PARTITION BY vehicle ORDER BY event_time)
),
segs AS (
  SELECT Lines AS line, date_trunc('hour', event_time) AS hour,
         {_q.haversine('CAST(p_lat AS DOUBLE)', 'CAST(p_lon AS DOUBLE)', 'CAST(Lat AS DOUBLE)', 'CAST(Lon AS DOUBLE)')}
           / (epoch(event_time) - epoch(p_time)) * 3.6 AS speed_kmh
  FROM pairs
  WHERE Lines IS NOT NULL AND p_time IS NOT NULL
    AND Lat IS NOT NULL AND Lon IS NOT NULL AND NOT (Lat = 0 AND Lon = 0)
    AND p_lat IS NOT NULL AND p_lon IS NOT NULL AND NOT (p_lat = 0 AND p_lon = 0)
    AND epoch(event_time) - epoch(p_time) > 0 AND epoch(event_time) - epoch(p_time) <= {MAX_SEGMENT_S}
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY line, hour ORDER BY speed_kmh) - 1 AS idx,
         count(*) OVER (PARTITION BY line, hour) AS n
  FROM segs
)
SELECT line, hour, count(*) AS segments, avg(speed_kmh) AS mean_speed_kmh,
       max(CASE WHEN idx = CAST(floor(0.5 * n) AS BIGINT) THEN speed_kmh END) AS p50_speed_kmh,
       avg(CASE WHEN speed_kmh > {FAST_KMH} THEN 1.0 ELSE 0.0 END) AS fast_share
FROM ranked GROUP BY line, hour"""
