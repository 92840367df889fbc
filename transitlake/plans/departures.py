"""What riders ask of the timetable: when a vehicle will really leave, and whether a change will work.

* The departure board of a moment adds the present delay of the serving vehicle.
* The forecast for a coming day adds the usual delay of a duty at a stop.
* Connections of the past days are planned from the timetable and checked against
  the departures that vehicles really made.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.functions.times import (
    FEED_TZ, add_seconds, clock_seconds, ntz, seconds_between, service_day_start,
)
from transitlake.plans.catalog import DEFAULT_AS_OF, SERVICE_DAY, TIMETABLE_SQL_CTES
from transitlake.plans.delay import LIVE_DELAY_BOARD_SQL, live_delay_board
from transitlake.plans.delay_history import (
    DELAYS_SQL_CTES, DEPARTURE, STOP, delay_history_job, planned_departures,
)
from transitlake.sources import decode, feeds, workspace

DUTY = ["line", "brigade"]
FORECAST_DAY = "2025-03-04"
# Groups by which past delays differ, from coarse to fine.
FORECAST_LEVELS = [["line"], DUTY, [*DUTY, *STOP]]
# Number of past delays at which a group's own median counts as much as that of the coarser group.
EVEN_WEIGHT = 2


def departures_of_day(catalog_records: DataFrame, service_day: str = SERVICE_DAY) -> DataFrame:
    """Complete departures of the service day, each once: stop, duty, time and its greatest direction."""
    rows = decode.decode_timetable(feeds.topic_records(catalog_records, feeds.TIMETABLE_TOPIC))
    rows = rows.withColumn("scheduled", add_seconds(service_day_start(service_day), clock_seconds("time")))
    key = [*STOP, *DUTY, "scheduled"]
    for column in key:
        rows = rows.where(F.col(column).isNotNull())
    return rows.groupBy(*key).agg(F.max("direction").alias("direction"))


def expected_departures(location_records: DataFrame, catalog_records: DataFrame, as_of=DEFAULT_AS_OF,
                        horizon_s: float = 1800, max_age_s: float = 600, service_day: str = SERVICE_DAY,
                        tz: str = FEED_TZ) -> DataFrame:
    """Departures expected within ``horizon_s`` after ``as_of``, late by the present delay of their vehicle.

    The vehicle is the one that reported last on the same line and brigade. What
    it has served already is left out. Without a vehicle the plan holds.
    """
    board = live_delay_board(location_records, catalog_records, as_of, max_age_s, service_day, tz)
    vehicle = F.struct("VehicleNumber", "delay_s", F.col("scheduled").alias("served"))
    serving = board.where(F.col("delay_s").isNotNull()).groupBy(*DUTY).agg(
        F.max_by(vehicle, F.struct("event_time", "VehicleNumber")).alias("v")
    )
    ahead = departures_of_day(catalog_records, service_day).join(serving, DUTY, "left").where(
        F.col("v").isNull() | (F.col("scheduled") > F.col("v.served"))
    )
    expected = add_seconds("scheduled", F.coalesce("v.delay_s", F.lit(0.0)))
    return ahead.select(
        *STOP, *DUTY, "direction", "scheduled", expected.alias("expected"), "v.VehicleNumber", "v.delay_s"
    ).where(F.col("expected").between(ntz(as_of), add_seconds(ntz(as_of), float(horizon_s))))


def delay_forecast(delays: DataFrame, timetable: DataFrame, day: str = FORECAST_DAY) -> DataFrame:
    """The delay to expect at every scheduled departure of ``day``, learned from delays before that day.

    The median of all past delays is moved towards the median of the line, of the
    duty and of the duty at the stop in turn, the further the more delays a group
    has. Null only if there are no past delays.
    """
    past = delays.where(F.col("actual") < service_day_start(day))
    middle = past.agg(F.median("delay_s").alias("m")).first()["m"]
    rows = planned_departures(timetable.where(F.col("service_day") == F.lit(day)))
    rows = rows.select(*DUTY, *STOP, "scheduled").distinct()
    rows = rows.withColumn("forecast_s", F.lit(middle).cast("double"))
    for level in FORECAST_LEVELS:
        usual = past.groupBy(*level).agg(F.median("delay_s").alias("own"), F.count(F.lit(1)).alias("n"))
        moved = F.col("forecast_s") + (F.col("own") - F.col("forecast_s")) * F.col("n") / (F.col("n") + EVEN_WEIGHT)
        rows = rows.join(usual, level, "left").withColumn("forecast_s", F.coalesce(moved, "forecast_s")).drop("own", "n")
    return rows.select(*DUTY, *STOP, "scheduled", "forecast_s")


def forecast_error(forecasts: DataFrame, delays: DataFrame, day: str = FORECAST_DAY) -> DataFrame:
    """Mean error in seconds of the forecasts for ``day``, beside that of the median past delay for every departure."""
    past = delays.where(F.col("actual") < service_day_start(day)).agg(F.median("delay_s").alias("m"))
    happened = delays.where(F.col("service_day") == F.lit(day))
    both = happened.join(forecasts, [*DUTY, *STOP, "scheduled"]).crossJoin(F.broadcast(past))
    return both.agg(
        F.count(F.lit(1)).alias("departures"),
        F.avg(F.abs(F.col("delay_s") - F.col("forecast_s"))).alias("forecast_error_s"),
        F.avg(F.abs(F.col("delay_s") - F.col("m"))).alias("median_error_s"),
    )


def connection_reliability(delays: DataFrame, timetable: DataFrame, change_s: float = 120,
                           wait_s: float = 900) -> DataFrame:
    """How often planned changes between two lines at a stop group worked.

    A departure connects to the first one of every other line and pole there that
    is planned ``change_s`` to ``wait_s`` later. It was caught if the vehicles
    really left at least ``change_s`` apart. Departures meet by stop group and
    slot of ``wait_s``, packed per line and pole, so no slot pairs all with all.
    """
    actual = delays.groupBy(*DEPARTURE).agg(F.min("actual").alias("actual"))
    planned = planned_departures(timetable).select(*DEPARTURE).distinct().join(actual, DEPARTURE, "left")
    planned = workspace.materialize(planned)

    def slot(earlier_s: float) -> Column:
        since = seconds_between(ntz("1970-01-01 00:00:00"), F.col("scheduled"))
        return F.floor((since - F.lit(float(earlier_s))) / F.lit(float(max(wait_s, 1))))

    onward = planned.withColumn("slot", F.explode(F.array_distinct(F.array(slot(wait_s), slot(change_s))))).groupBy(
        "stop_group", "slot", F.col("line").alias("to_line"), F.col("pole").alias("to_pole")
    ).agg(F.collect_list(F.struct("scheduled", "brigade", "service_day", "actual")).alias("onward"))
    joined = planned.withColumn("slot", slot(0)).join(onward, ["stop_group", "slot"]).where("line != to_line")
    earliest, latest = (add_seconds("scheduled", float(s)) for s in (change_s, wait_s))
    first = F.array_min(F.filter("onward", lambda b: b["scheduled"].between(earliest, latest)))
    pairs = joined.select(
        "stop_group", F.col("line").alias("from_line"), "to_line", "to_pole", "actual", first.alias("b")
    ).where(F.col("b").isNotNull())
    apart = seconds_between("actual", F.col("b.actual"))
    counts = pairs.groupBy("stop_group", "from_line", "to_line", "to_pole").agg(
        F.count(F.lit(1)).alias("planned"), F.count(apart).alias("seen"), F.count_if(apart >= float(change_s)).alias("caught"),
    )
    return counts.withColumn("caught_share", F.when(F.col("seen") > 0, F.col("caught") / F.col("seen")))


def expected_departures_job(spark: SparkSession, tables: str, as_of=DEFAULT_AS_OF, horizon_s: float = 1800,
                            max_age_s: float = 600) -> DataFrame:
    return expected_departures(
        feeds.location_feed(spark, tables), feeds.catalog_feed(spark, tables), as_of, horizon_s, max_age_s
    )


def delay_forecast_job(spark: SparkSession, tables: str, day: str = FORECAST_DAY, show: bool = True) -> DataFrame:
    """Forecast of one day; ``show`` prints its error against what then happened."""
    delays = delay_history_job(spark, tables)
    forecasts = workspace.materialize(delay_forecast(delays, feeds.timetable_log(spark, tables), day))
    if show:
        forecast_error(forecasts, delays, day).show()
    return forecasts


def connection_reliability_job(spark: SparkSession, tables: str, change_s: float = 120, wait_s: float = 900) -> DataFrame:
    return connection_reliability(delay_history_job(spark, tables), feeds.timetable_log(spark, tables), change_s, wait_s)


# Reference SQL (DuckDB) of the queries above, with their default parameters.

EXPECTED_DEPARTURES_SQL = f"""WITH board AS ({LIVE_DELAY_BOARD_SQL.replace('INTERVAL 30 SECOND', 'INTERVAL 600 SECOND')}),
{TIMETABLE_SQL_CTES},
serving AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY line, brigade ORDER BY event_time DESC, VehicleNumber DESC) AS rn
    FROM board WHERE delay_s IS NOT NULL
  ) WHERE rn = 1
),
planned AS (
  SELECT stop_group, pole, line, brigade, max(direction) AS direction,
         TIMESTAMP '{SERVICE_DAY} 00:00:00'
         + to_seconds(CAST(split_part(time, ':', 1) AS INTEGER) * 3600 + CAST(split_part(time, ':', 2) AS INTEGER) * 60
                      + CAST(split_part(time, ':', 3) AS INTEGER)) AS scheduled
  FROM deps
  WHERE regexp_full_match(time, '[0-9]{{1,3}}:[0-5][0-9]:[0-5][0-9]') AND stop_group IS NOT NULL AND pole IS NOT NULL
    AND line IS NOT NULL AND brigade IS NOT NULL
  GROUP BY ALL
)
SELECT * FROM (
  SELECT p.*, p.scheduled + to_microseconds(CAST(coalesce(s.delay_s, 0) * 1000000 AS BIGINT)) AS expected,
         s.VehicleNumber, s.delay_s
  FROM planned p LEFT JOIN serving s ON s.line = p.line AND s.brigade = p.brigade
  WHERE s.line IS NULL OR p.scheduled > s.scheduled
) WHERE expected BETWEEN TIMESTAMP '{DEFAULT_AS_OF}' AND TIMESTAMP '{DEFAULT_AS_OF}' + INTERVAL 30 MINUTE"""

CONNECTION_RELIABILITY_SQL = f"""{DELAYS_SQL_CTES},
made AS (
  SELECT p.*, d.actual
  FROM (SELECT DISTINCT service_day, line, brigade, stop_group, pole, scheduled FROM planned) p
  LEFT JOIN (SELECT service_day, line, brigade, stop_group, pole, scheduled, min(actual) AS actual FROM delays GROUP BY ALL) d
    USING (service_day, line, brigade, stop_group, pole, scheduled)
),
connected AS (
  SELECT a.stop_group, a.line AS from_line, b.line AS to_line, b.pole AS to_pole, a.actual AS arrived, b.actual AS left_at,
         row_number() OVER (
           PARTITION BY a.service_day, a.line, a.brigade, a.stop_group, a.pole, a.scheduled, b.line, b.pole
           ORDER BY b.scheduled, b.brigade, b.service_day) AS rn
  FROM made a JOIN made b ON b.stop_group = a.stop_group AND b.line <> a.line
   AND b.scheduled BETWEEN a.scheduled + INTERVAL 120 SECOND AND a.scheduled + INTERVAL 900 SECOND
)
SELECT stop_group, from_line, to_line, to_pole, count(*) AS planned,
       count(CASE WHEN arrived IS NOT NULL AND left_at IS NOT NULL THEN 1 END) AS seen,
       count(CASE WHEN left_at >= arrived + INTERVAL 120 SECOND THEN 1 END) AS caught,
       count(CASE WHEN left_at >= arrived + INTERVAL 120 SECOND THEN 1 END)
         / nullif(count(CASE WHEN arrived IS NOT NULL AND left_at IS NOT NULL THEN 1 END), 0) AS caught_share
FROM connected WHERE rn = 1 GROUP BY stop_group, from_line, to_line, to_pole"""
