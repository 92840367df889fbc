"""Landed Kafka records of the city feeds, and the fixed schemas of their payloads.

A feed table holds Kafka records as the Kafka source gives them:
``key, value (binary), topic, partition, offset, timestamp, timestampType``.
A record is identified by ``(topic, partition, offset)``; a redelivered record
is an identical copy. Readers here never shuffle the raw ``value`` column just
to remove copies: callers first reduce a record to the few columns they need
(see :func:`distinct_by_record`), or drop copies from keys and file
positions alone (see :func:`unique_records`).
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOCATION_TOPIC = "transport-location"
STOPS_TOPIC = "stops"
ROUTES_TOPIC = "routes"
TIMETABLE_TOPIC = "timetable"

RECORD_KEY = ["topic", "partition", "offset"]
# Where a record was read from: file and row within it.
PLACE = ["file", "row"]

FEED_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# One vehicle position as the location API reports it.
POSITION_FIELDS = ["Lines", "Lon", "VehicleNumber", "Time", "Lat", "Brigade"]
POSITION_SCHEMA = T.StructType(
    [
        T.StructField("Lines", T.StringType()),
        T.StructField("Lon", T.FloatType()),
        T.StructField("VehicleNumber", T.StringType()),
        T.StructField("Time", T.StringType()),
        T.StructField("Lat", T.FloatType()),
        T.StructField("Brigade", T.StringType()),
    ]
)
KEY_VALUE = T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.StringType())])
STOPS_PAYLOAD = T.StructType(
    [T.StructField("result", T.ArrayType(T.StructType([T.StructField("values", T.ArrayType(KEY_VALUE))])))]
)
TIMETABLE_PAYLOAD = T.StructType([T.StructField("result", T.ArrayType(T.ArrayType(KEY_VALUE)))])
TIMETABLE_KEY = T.StructType(
    [
        T.StructField("busstopId", T.StringType()),
        T.StructField("busstopNr", T.StringType()),
        T.StructField("line", T.StringType()),
    ]
)
ROUTE_STOP_FIELDS = ["nr_zespolu", "nr_przystanku", "odleglosc", "ulica_id", "typ"]
ROUTE_STOP = T.StructType([T.StructField(n, T.StringType()) for n in ROUTE_STOP_FIELDS])
ROUTES_PAYLOAD = T.StructType(
    [
        T.StructField(
            "result",
            T.MapType(T.StringType(), T.MapType(T.StringType(), T.MapType(T.StringType(), ROUTE_STOP))),
        )
    ]
)

WEATHER_SCHEMA = T.StructType(
    [T.StructField("processingTime", T.LongType())]
    + [T.StructField(n, T.DoubleType()) for n in ("temperature", "wind_speed", "wind_angle", "cloud_cover")]
)

# Stop catalogue keys that get their own column; all others go to ``extra``.
STOP_KEYS = ["zespol", "slupek", "nazwa_zespolu", "szer_geo", "dlug_geo"]
# Timetable departure keys that get their own column.
DEPARTURE_KEYS = ["brigade", "direction", "variant", "time"]


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """A Parquet table ``<base>/<name>.parquet``."""
    return spark.read.parquet(table_path(base, name))


def read_matching(spark: SparkSession, folder: str, glob: str) -> DataFrame:
    """Parquet files of ``folder`` whose names match ``glob`` (e.g. one day's files ``*-20250303*``).

    The file names are filtered while listing, so other files are never opened.
    """
    return spark.read.option("pathGlobFilter", glob).parquet(folder)


def read_feed(spark: SparkSession, base: str, name: str) -> DataFrame:
    """A landed Kafka feed table with the fixed record schema."""
    return spark.read.schema(FEED_SCHEMA).parquet(table_path(base, name))


def payload_text(value: Column | str = "value") -> Column:
    """UTF-8 text of a binary Kafka value; invalid bytes become U+FFFD, NULL stays NULL."""
    v = F.col(value) if isinstance(value, str) else value
    return v.cast("string")


def topic_records(feed: DataFrame, topic: str) -> DataFrame:
    return feed.where(F.col("topic") == F.lit(topic))


def distinct_by_record(df: DataFrame, key: list[str] | None = None) -> DataFrame:
    """Keep one row per Kafka record (or per ``key``), for rows that copies share.

    Use it on narrow per-record or per-element projections: the copies of a
    record are identical, so any survivor is right, and the shuffle carries
    only the projected columns with a map-side combine.
    """
    return df.dropDuplicates(key or RECORD_KEY)


def with_places(records: DataFrame) -> DataFrame | None:
    """``records`` with ``file`` and ``row``, the place each was read from; None if they are no plain file scan."""
    try:
        return records.select(
            "*", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")
        )
    except AnalysisException:
        return None


# Largest number of surplus copies removed with a broadcast anti-join; beyond
# it the copies are removed by a keyed de-duplication (a shuffle of records).
MAX_BROADCAST_COPIES = 2_000_000


def unique_records(records: DataFrame, max_broadcast: int = MAX_BROADCAST_COPIES) -> DataFrame:
    """One row per (topic, partition, offset), without shuffling payloads when copies are few.

    Copies are found from keys and file positions only (``_metadata`` of the
    file scan): one aggregation of the keys (with a map-side combine) counts
    the surplus copies; without any, the records are returned as they are.
    Otherwise the surplus copies of repeated keys (every copy but the first
    by file and row) are listed, and when there are at most ``max_broadcast``
    of them they are removed by a broadcast anti-join on (file, row), so the
    records themselves are never shuffled. More copies than that, or an
    input that is not a plain file scan, fall back to a keyed de-duplication.
    """
    placed = with_places(records)
    if placed is None:
        return records.dropDuplicates(RECORD_KEY)
    ids = placed.select(*RECORD_KEY, *PLACE)
    per_key = ids.groupBy(*RECORD_KEY).agg(F.count(F.lit(1)).alias("_n"))
    extra = per_key.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).alias("extra")).first()["extra"]
    if extra == 0:
        return records
    if extra > max_broadcast:
        return records.dropDuplicates(RECORD_KEY)
    dup_keys = per_key.where(F.col("_n") > 1).drop("_n")
    copies = ids.join(dup_keys, RECORD_KEY, "left_semi")
    first = Window.partitionBy(*RECORD_KEY).orderBy(*PLACE)
    surplus = copies.withColumn("_k", F.row_number().over(first)).where(F.col("_k") > 1).select(*PLACE)
    return placed.join(F.broadcast(surplus), PLACE, "left_anti").drop(*PLACE)


def location_feed(spark: SparkSession, tables: str) -> DataFrame:
    """Records of topic ``transport-location`` from ``<tables>/location_feed.parquet``."""
    return topic_records(read_feed(spark, tables, "location_feed"), LOCATION_TOPIC)


def catalog_feed(spark: SparkSession, tables: str) -> DataFrame:
    """Records of the stops, routes and timetable topics from ``<tables>/catalog_feed.parquet``."""
    return read_feed(spark, tables, "catalog_feed")


def position_log(spark: SparkSession, tables: str) -> DataFrame:
    """The stored position history, ``<tables>/position_log.parquet``."""
    return read_table(spark, tables, "position_log")


def timetable_log(spark: SparkSession, tables: str) -> DataFrame:
    """The stored timetables of past service days, ``<tables>/timetable_log.parquet``."""
    return read_table(spark, tables, "timetable_log")


def weather_log(spark: SparkSession, tables: str) -> DataFrame:
    """The weather history, ``<tables>/weather_log.parquet``."""
    return read_table(spark, tables, "weather_log")
