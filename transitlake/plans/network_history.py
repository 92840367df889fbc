"""The network day by day: which stops each line had on a past date.

The catalogues arrive once a day and partition. A record is in force from its
day until the next record of its partition, and after the last day of the
catalogues the last network stays. Stops that did not change are kept as one row
with a range of days, so the table grows with the changes of the network, not with
the number of days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitlake.functions.text import as_double
from transitlake.functions.times import FEED_TZ, add_seconds, local_wall
from transitlake.operators.snapshots import chosen_records
from transitlake.sources import decode, feeds

LAST_MOMENT = "9999-12-31"
RECORD = ["partition", "offset"]


def records_by_day(catalog_records: DataFrame, tz: str = FEED_TZ) -> DataFrame:
    """``day, topic, partition, offset, latest``: the stops and routes records in force at the end of every day.

    A day ends at 23:59:59. ``latest`` marks the last day of the catalogues.
    Only record keys and times are read; there is one row per day and partition.
    """
    both = catalog_records.where(F.col("topic").isin(feeds.STOPS_TOPIC, feeds.ROUTES_TOPIC))
    keys = feeds.distinct_by_record(both.select(*feeds.RECORD_KEY, "timestamp"))
    day = F.to_date(add_seconds(local_wall("timestamp", tz), 0.999999))
    last = keys.groupBy("topic", "partition", day.alias("first")).agg(
        F.max_by("offset", F.struct("timestamp", "offset")).alias("offset")
    )
    series = Window.partitionBy("topic", "partition").orderBy("first")
    end = F.max("first").over(Window.partitionBy(F.lit(0)))
    ranges = last.withColumn("end", end).withColumn("next", F.lead("first").over(series))
    until = F.coalesce(F.date_sub("next", 1), "end")
    days = ranges.select("topic", *RECORD, "end", F.explode(F.sequence("first", until)).alias("day"))
    return days.select("day", "topic", *RECORD, (F.col("day") == F.col("end")).alias("latest"))


def network_by_day(catalog_records: DataFrame, tz: str = FEED_TZ) -> DataFrame:
    """Every route stop of every day, with the position of its stop in that day's catalogue.

    Columns: ``day, latest, line, variant, stop_numer, stop_group, pole, lat, lon``;
    a stop missing in the catalogue has no position.
    """
    in_force = records_by_day(catalog_records, tz)

    def of(topic: str, decoder) -> DataFrame:
        own = in_force.where(F.col("topic") == topic)
        records = chosen_records(feeds.topic_records(catalog_records, topic), own)
        return decoder(records).join(F.broadcast(own.drop("topic")), RECORD)

    order = ["timestamp", *RECORD]
    stop = ["day", "zespol", "slupek"]
    stops = of(feeds.STOPS_TOPIC, decode.decode_stops).groupBy(*stop).agg(
        F.max_by(F.struct("szer_geo", "dlug_geo"), F.struct(*order, "pos")).alias("at")
    )
    path = ["day", "latest", "line_number", "line_variant", "stop_numer"]
    routes = of(feeds.ROUTES_TOPIC, decode.flatten_routes).groupBy(*path).agg(
        F.max_by(F.struct("nr_zespolu", "nr_przystanku"), F.struct(*order)).alias("stop")
    )
    routes = routes.select(
        "day", "latest", F.col("line_number").alias("line"), F.col("line_variant").alias("variant"), "stop_numer",
        F.col("stop.nr_zespolu").alias("stop_group"), F.col("stop.nr_przystanku").alias("pole"),
    )
    stops = stops.select(
        "day", F.col("zespol").alias("stop_group"), F.col("slupek").alias("pole"),
        as_double("at.szer_geo").alias("lat"), as_double("at.dlug_geo").alias("lon"),
    )
    return routes.join(stops, ["day", "stop_group", "pole"], "left")


def as_ranges(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct ``columns`` of daily rows with the days they held: ``first_day`` to ``last_day``, both included.

    What holds on the last day of the catalogues holds from then on.
    """
    daily = rows.groupBy(*columns, "day").agg(F.max("latest").alias("latest"))
    run = F.date_sub("day", F.row_number().over(Window.partitionBy(*columns).orderBy("day")))
    last = F.when(F.max("latest"), F.lit(LAST_MOMENT).cast("date")).otherwise(F.max("day"))
    return daily.withColumn("run", run).groupBy(*columns, "run").agg(
        F.min("day").alias("first_day"), last.alias("last_day")
    ).drop("run")


def line_stop_ranges(network: DataFrame) -> DataFrame:
    """``line, stop_group, pole, lat, lon`` with the days on which the line served the stop at that place."""
    placed = network.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    return as_ranges(placed, ["line", "stop_group", "pole", "lat", "lon"])
