"""Trips that vehicles really made, rebuilt from the stored history.

A vehicle's visits to stops are laid beside the ordered stops of every variant of
its line. As long as its places in a variant grow, it may be on a trip of that
variant; a step back or a long silence begins another one. Both directions of a
line share stops, so a vehicle's visits fit several variants for a while: a trip
that lies within the time of a better one is dropped, where more stops seen count
first and then the variant with fewer stops. Trips in a row may share the visit at
the terminus, which ends one and begins the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from transitlake.functions.text import natural_order_keys
from transitlake.functions.times import FEED_TZ, seconds_between
from transitlake.operators.series import latest_marked_before
from transitlake.plans.delay_history import STOP, changes, match_departures, planned_departures, reports_at_stops
from transitlake.plans.network_history import as_ranges, network_by_day
from transitlake.sources import feeds, workspace

DUTY = ["VehicleNumber", "line", "brigade"]
# Longest time between two visits of one trip.
MAX_SILENCE_S = 5400


def stop_visits(at_stops: DataFrame) -> DataFrame:
    """Runs of a vehicle's reports at one stop: ``arrived`` is the first report, ``left`` the last."""
    n = at_stops.count()
    rows = changes(at_stops, ["line", "brigade", *STOP], n)
    opened = latest_marked_before(rows, ["VehicleNumber"], "event_time", "starts", "event_time",
                                  F.to_date("event_time"), out="opened", rows=n)
    run = F.when(F.col("starts"), F.col("event_time")).otherwise(F.col("opened"))
    return opened.where(F.col("stop_group").isNotNull()).groupBy(*DUTY, *STOP, run.alias("arrived")).agg(
        F.max("event_time").alias("left")
    )


def variant_places(network: DataFrame) -> DataFrame:
    """Places of stops in every variant, with the variant's number of stops and last stop group (its direction), by days."""
    variant = Window.partitionBy("day", "line", "variant")
    order = variant.orderBy(*natural_order_keys("stop_numer"))
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    placed = network.select(
        "day", "latest", "line", "variant", *STOP, F.row_number().over(order).alias("place"),
        F.count(F.lit(1)).over(variant).alias("stops_planned"), F.last("stop_group").over(whole).alias("direction"),
    ).where(F.col("stop_group").isNotNull() & F.col("pole").isNotNull())
    return as_ranges(placed, ["line", "variant", *STOP, "place", "stops_planned", "direction"])


def possible_trips(visits: DataFrame, places: DataFrame, max_silence_s: float = MAX_SILENCE_S) -> DataFrame:
    """Every stretch of a vehicle's visits along one variant with at least two stops."""
    fits = visits.join(places, ["line", *STOP]).where(F.to_date("arrived").between(F.col("first_day"), F.col("last_day")))
    # At a stop that is both first and last of a variant, the end of a trip comes before the next start.
    in_time = Window.partitionBy(*DUTY, "variant").orderBy("arrived", F.desc("place"))
    before = lambda c: F.lag(c).over(in_time)
    onward = (F.col("place") > before("place")) & (seconds_between(before("left"), F.col("arrived")) <= F.lit(float(max_silence_s)))
    begins = F.when(onward, 0).otherwise(1)
    stretches = fits.withColumn("begins", begins).withColumn("trip", F.sum("begins").over(in_time))
    visit = F.struct(*STOP, "arrived", "left")
    return stretches.groupBy(*DUTY, "variant", "trip").agg(
        F.min_by(visit, "place").alias("first"), F.max_by(visit, "place").alias("last"),
        F.count(F.lit(1)).alias("stops_seen"), F.max("stops_planned").alias("stops_planned"),
        F.max_by("direction", "place").alias("direction"),
    ).where(F.col("stops_seen") > 1)


def best_trips(trips: DataFrame) -> DataFrame:
    """Trips that do not lie within the time of a better trip of the same vehicle, line and brigade."""
    order = Window.partitionBy(*DUTY).orderBy(
        "first.arrived", F.desc("last.arrived"), F.desc("stops_seen"), "stops_planned", "variant"
    ).rowsBetween(Window.unboundedPreceding, -1)
    covered = F.coalesce(F.max("last.arrived").over(order) >= F.col("last.arrived"), F.lit(False))
    return trips.withColumn("covered", covered).where(~F.col("covered")).drop("covered")


def trip_log(positions: DataFrame, catalog_records: DataFrame, timetable: DataFrame, radius_m: float = 150,
             window_s: float = 1800, max_silence_s: float = MAX_SILENCE_S, tz: str = FEED_TZ) -> DataFrame:
    """Trips with their line, direction, ends and the delay at both ends.

    A trip starts when the vehicle leaves its first stop seen and ends when it
    reaches the last. The delays compare these times with the timetable of the
    trip's variant; they are null where no departure is at most ``window_s`` away.
    ``gained_s`` is the delay at the end less that at the start.
    """
    network = workspace.materialize(network_by_day(catalog_records, tz))
    visits = stop_visits(reports_at_stops(positions, network, radius_m))
    trips = workspace.materialize(best_trips(possible_trips(visits, variant_places(network), max_silence_s)))
    key = [*DUTY, "variant", "trip"]
    end = lambda name, visit, time: F.struct(F.lit(name).alias("end"), *[f"{visit}.{c}" for c in STOP], F.col(f"{visit}.{time}").alias("actual"))
    ends = trips.select(*key, F.inline(F.array(end("start", "first", "left"), end("end", "last", "arrived"))))
    matched = match_departures(ends, planned_departures(timetable), window_s, by=["variant"])
    delay = lambda name: F.max(F.when(F.col("end") == name, F.col("delay_s"))).alias(f"{name}_delay_s")
    delays = matched.groupBy(*key).agg(delay("start"), delay("end"))
    return trips.join(delays, key, "left").select(
        *DUTY, "variant", "direction",
        F.col("first.stop_group").alias("from_group"), F.col("first.pole").alias("from_pole"), F.col("first.left").alias("started"),
        F.col("last.stop_group").alias("to_group"), F.col("last.pole").alias("to_pole"), F.col("last.arrived").alias("ended"),
        "stops_seen", "stops_planned", "start_delay_s", "end_delay_s",
        (F.col("end_delay_s") - F.col("start_delay_s")).alias("gained_s"),
    )


def trip_log_job(spark: SparkSession, tables: str) -> DataFrame:
    return trip_log(feeds.position_log(spark, tables), feeds.catalog_feed(spark, tables), feeds.timetable_log(spark, tables))
