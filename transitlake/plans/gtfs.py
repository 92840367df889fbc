"""The network and timetable of one service day as a GTFS feed (text files that trip planners read).

GTFS wants one file per table, so each is written by one task. A feed holds a
single day of one network; it does not grow with the stored history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from transitlake.functions.text import as_double
from transitlake.functions.times import FEED_TZ, clock_seconds
from transitlake.plans import sql_fragments as _q
from transitlake.plans.catalog import SERVICE_DAY, TIMETABLE_SQL_CTES, last_entry_per_stop, stops_at
from transitlake.sources import decode, feeds, workspace

DUTY = ["line", "brigade"]
STOP = ["stop_group", "pole"]
BUS = 3  # GTFS route type
# Which column of a file must name a row of which other file.
REFERENCES = [
    ("stop_times", "stop_id", "stops"), ("stop_times", "trip_id", "trips"),
    ("trips", "route_id", "routes"), ("trips", "service_id", "calendar_dates"),
]


def trip_departures(catalog_records: DataFrame) -> DataFrame:
    """Departures of the timetable in trips: runs of one variant among the departures of a line and brigade.

    ``trip_no`` counts the trips of a duty and ``stop_sequence`` the departures of
    a trip. The windows hold one vehicle's work of one day.
    """
    rows = decode.decode_timetable(feeds.topic_records(catalog_records, feeds.TIMETABLE_TOPIC))
    rows = rows.select(*DUTY, "variant", *STOP, clock_seconds("time").alias("seconds")).distinct()
    for column in rows.columns:
        rows = rows.where(F.col(column).isNotNull())
    order = Window.partitionBy(*DUTY).orderBy("seconds", "variant", *STOP)
    begins = F.lag("variant").over(order).eqNullSafe(F.col("variant"))
    rows = rows.withColumn("begins", F.when(begins, 0).otherwise(1)).withColumn("trip_no", F.sum("begins").over(order))
    in_trip = Window.partitionBy(*DUTY, "trip_no").orderBy("seconds", "variant", *STOP)
    return rows.drop("begins").withColumn("stop_sequence", F.row_number().over(in_trip).cast("long"))


def placed_stops(catalog_records: DataFrame, service_day: str = SERVICE_DAY, tz: str = FEED_TZ) -> DataFrame:
    """Stops of the day's catalogue that have a position: ``stop_group, pole, name, lat, lon``."""
    stops = last_entry_per_stop(stops_at(catalog_records, f"{service_day} 23:59:59", tz)).select(
        F.col("zespol").alias("stop_group"), F.col("slupek").alias("pole"), F.col("nazwa_zespolu").alias("name"),
        as_double("szer_geo").alias("lat"), as_double("dlug_geo").alias("lon"),
    )
    # Infinite values and NaN are no positions; NaN compares as greater than any number.
    return stops.where((F.abs("lat") < float("inf")) & (F.abs("lon") < float("inf")))


def clock_text(seconds: str) -> Column:
    """Seconds since midnight as ``HH:MM:SS``; hours go beyond 23."""
    parts = [F.floor(F.col(seconds) / 3600), F.floor(F.col(seconds) / 60) % 60, F.col(seconds) % 60]
    two_digits = [F.when(p < 10, F.concat(F.lit("0"), p.cast("string"))).otherwise(p.cast("string")) for p in parts]
    return F.concat_ws(":", *two_digits)


def made_id(*columns: str) -> Column:
    """One text from several; different values never give the same id."""
    return F.concat_ws("/", *[F.url_encode(F.col(c).cast("string")) for c in columns])


def feed_files(stop_times: DataFrame, stops: DataFrame, service_day: str = SERVICE_DAY, agency: str = "City transport",
               agency_url: str = "https://example.org", tz: str = FEED_TZ) -> dict[str, DataFrame]:
    """The files of the feed by name, each with the columns of the GTFS reference."""
    spark = stop_times.sparkSession
    trip = made_id(*DUTY, "trip_no").alias("trip_id")
    service = F.lit(service_day).alias("service_id")
    stop = made_id(*STOP)
    return {
        "agency": spark.range(1).select(
            F.lit(agency).alias("agency_name"), F.lit(agency_url).alias("agency_url"), F.lit(tz).alias("agency_timezone")
        ),
        "calendar_dates": spark.range(1).select(
            service, F.lit(service_day.replace("-", "")).alias("date"), F.lit(1).alias("exception_type")
        ),
        "stops": stops.select(
            stop.alias("stop_id"), F.coalesce("name", stop).alias("stop_name"),
            F.col("lat").alias("stop_lat"), F.col("lon").alias("stop_lon"),
        ),
        "routes": stop_times.select("line").distinct().select(
            made_id("line").alias("route_id"), F.col("line").alias("route_short_name"), F.lit(BUS).alias("route_type")
        ),
        "trips": stop_times.select(*DUTY, "trip_no").distinct().select(made_id("line").alias("route_id"), service, trip),
        "stop_times": stop_times.select(
            trip, F.col("departure_time").alias("arrival_time"), "departure_time", stop.alias("stop_id"), "stop_sequence"
        ),
    }


def write_feed(files: dict[str, DataFrame], folder: str) -> None:
    """Write every table as ``<folder>/<name>.txt`` and check that ids which one file names exist in the other."""
    for name, table in files.items():
        workspace.write_text_table(table, f"{folder}/{name}.txt")
    spark = files["stops"].sparkSession
    read = lambda name: spark.read.option("header", True).option("escape", '"').csv(f"{folder}/{name}.txt")
    for name, column, other in REFERENCES:
        if not read(name).join(read(other), column, "left_anti").isEmpty():
            raise ValueError(f"{name}.txt has a {column} that {other}.txt lacks")


def gtfs_export(catalog_records: DataFrame, service_day: str = SERVICE_DAY, folder: str | None = None,
                tz: str = FEED_TZ) -> DataFrame:
    """Write the feed of ``service_day`` and return its stop times.

    Departures from stops without a position are left out; ``left_out`` beside
    the feed lists how many each stop lost.
    """
    spark = catalog_records.sparkSession
    folder = folder or workspace.new_output_dir(spark, "gtfs")
    stops = workspace.materialize(placed_stops(catalog_records, service_day, tz))
    departures = workspace.materialize(trip_departures(catalog_records))
    departures.join(stops, STOP, "left_anti").groupBy(*STOP).agg(F.count(F.lit(1)).alias("departures")).write.mode(
        "errorifexists").parquet(f"{folder}/left_out")
    stop_times = departures.join(stops.select(*STOP), STOP, "left_semi").select(
        *DUTY, "trip_no", "stop_sequence", "variant", *STOP, clock_text("seconds").alias("departure_time")
    )
    write_feed(feed_files(stop_times, stops, service_day, tz=tz), f"{folder}/feed")
    return stop_times


def gtfs_export_job(spark: SparkSession, tables: str) -> DataFrame:
    return gtfs_export(feeds.catalog_feed(spark, tables))


# Reference SQL (DuckDB) of the query above, with its default parameters.

GTFS_EXPORT_SQL = f"""WITH {_q.catalog_at('stops', 'stop_recs', f'{SERVICE_DAY} 23:59:59')},
{_q.stop_entries('stop_recs', 'stop_rows')},
{TIMETABLE_SQL_CTES},
placed AS (
  SELECT zespol, slupek FROM (
    SELECT *, row_number() OVER (PARTITION BY zespol, slupek
                                 ORDER BY timestamp DESC, partition DESC, "offset" DESC, pos DESC) AS rn
    FROM stop_rows WHERE zespol IS NOT NULL AND slupek IS NOT NULL
  ) WHERE rn = 1 AND isfinite(TRY_CAST(trim(szer_geo) AS DOUBLE)) AND isfinite(TRY_CAST(trim(dlug_geo) AS DOUBLE))
),
timed AS (
  SELECT DISTINCT line, brigade, variant, stop_group, pole,
         CAST(split_part(time, ':', 1) AS INTEGER) * 3600 + CAST(split_part(time, ':', 2) AS INTEGER) * 60
         + CAST(split_part(time, ':', 3) AS INTEGER) AS seconds
  FROM deps
  WHERE regexp_full_match(time, '[0-9]{{1,3}}:[0-5][0-9]:[0-5][0-9]') AND line IS NOT NULL AND brigade IS NOT NULL
    AND variant IS NOT NULL AND stop_group IS NOT NULL AND pole IS NOT NULL
),
ordered AS (
  SELECT *, row_number() OVER w AS k, row_number() OVER (
    PARTITION BY line, brigade, variant ORDER BY seconds, stop_group, pole) AS k_variant
  FROM timed WINDOW w AS (PARTITION BY line, brigade ORDER BY seconds, variant, stop_group, pole)
),
runs AS (SELECT *, min(k) OVER (PARTITION BY line, brigade, variant, k - k_variant) AS first_k FROM ordered)
SELECT line, brigade, dense_rank() OVER (PARTITION BY line, brigade ORDER BY first_k) AS trip_no,
       k - first_k + 1 AS stop_sequence, variant, stop_group, pole,
       format('{{:02d}}:{{:02d}}:{{:02d}}', seconds // 3600, seconds // 60 % 60, seconds % 60) AS departure_time
FROM runs QUALIFY EXISTS (SELECT 1 FROM placed WHERE zespol = stop_group AND slupek = pole)"""
