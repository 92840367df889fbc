"""Delays over the stored position history of all past days, and what follows from them.

1. Reports: one per vehicle and report time, each with the nearest stop that its
   line had on that day.
2. A passage is a maximal run of a vehicle's reports with one line, brigade and stop.
3. Each passage takes the nearest scheduled departure of its line, brigade and
   stop, of whichever service day: a departure at 25:10 belongs to the day before
   the passage. Departures are packed by the dates on which they can be met, so a
   passage looks at one day's departures however long the history is.

The matched passages are kept as a table in folders by service day; the other
jobs here read that table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from transitlake.functions.text import natural_order_keys
from transitlake.functions.times import (
    FEED_TZ, add_seconds, clock_seconds, hour_start, ntz, seconds_between,
)
from transitlake.operators.nearest import nearest_on_line
from transitlake.operators.percentiles import holds_rank, ranked_counts
from transitlake.operators.series import latest_marked_before, previous_in_series
from transitlake.plans import sql_fragments as _q
from transitlake.plans import weather
from transitlake.plans.catalog import DEFAULT_AS_OF, NETWORK_AS_OF_SQL, network_as_of
from transitlake.plans.delay import LATE_AFTER_S
from transitlake.plans.history import position_dedup, reports
from transitlake.plans.network_history import as_ranges, line_stop_ranges, network_by_day
from transitlake.sources import feeds, workspace

STOP = ["stop_group", "pole"]
DEPARTURE = ["service_day", "line", "brigade", *STOP, "scheduled"]
DELAY_COLUMNS = ["service_day", "VehicleNumber", "line", "brigade", *STOP, "actual", "scheduled", "delay_s"]
PROFILE_AS_OF = "2025-03-04 23:59:59"


def reports_at_stops(positions: DataFrame, network: DataFrame, radius_m: float = 150) -> DataFrame:
    """Every complete report of the history with its stop on that day (null where none is within ``radius_m``).

    Columns: ``VehicleNumber, line, brigade, event_time, stop_group, pole``. The
    result is stored, as the scans along the vehicles read it more than once.
    """
    complete = position_dedup(positions).where(
        F.col("Lines").isNotNull() & F.col("Brigade").isNotNull() & F.col("Lat").isNotNull() & F.col("Lon").isNotNull()
    ).withColumn("day", F.to_date("event_time"))
    existed = lambda stop: F.col("day").between(stop["first_day"], stop["last_day"])
    tagged = nearest_on_line(
        complete, workspace.materialize(line_stop_ranges(network)),
        point_line="Lines", point_lat="Lat", point_lon="Lon", cand_line="line", cand_lat="lat", cand_lon="lon",
        key_cols=STOP, payload=["first_day", "last_day"], radius_m=radius_m, keep_unmatched=True, accept=existed,
    )
    return workspace.materialize(tagged.select(
        "VehicleNumber", F.col("Lines").alias("line"), F.col("Brigade").alias("brigade"), "event_time",
        F.col("near_stop_group").alias("stop_group"), F.col("near_pole").alias("pole"),
    ))


def changes(at_stops: DataFrame, columns: list[str], rows: int) -> DataFrame:
    """``at_stops`` with ``starts``: the report is at a stop and the vehicle's report before it differs in ``columns``.

    ``rows`` is the number of reports.
    """
    before = previous_in_series(at_stops, ["VehicleNumber"], "event_time", columns, F.to_date("event_time"), out="before", rows=rows)
    same = F.struct(*columns).eqNullSafe(F.col("before"))
    return before.withColumn("starts", F.col("stop_group").isNotNull() & ~same).drop("before")


def passages(at_stops: DataFrame) -> DataFrame:
    """First report of every run of a vehicle with one line, brigade and stop, its time as ``actual``."""
    starts = changes(at_stops, ["line", "brigade", *STOP], at_stops.count()).where("starts")
    return starts.select("VehicleNumber", "line", "brigade", *STOP, F.col("event_time").alias("actual"))


def planned_departures(timetable: DataFrame) -> DataFrame:
    """Stored timetable rows with the time they stand for; incomplete and unreadable ones are left out."""
    readable = F.col("service_day").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z")
    day = F.when(readable, F.col("service_day").try_cast("date")).cast("timestamp_ntz")
    rows = timetable.withColumn("scheduled", add_seconds(day, clock_seconds("time")))
    for column in DEPARTURE:
        rows = rows.where(F.col(column).isNotNull())
    return rows.select(*DEPARTURE, "variant")


def match_departures(passage_rows: DataFrame, departures: DataFrame, window_s: float = 1800,
                     by: Sequence[str] = ()) -> DataFrame:
    """Passages with the nearest scheduled time at most ``window_s`` away; ties go to the earlier one.

    Adds ``service_day, scheduled, delay_s`` to all columns of the passages.
    Line, brigade and stop must be equal, and the columns ``by`` as well.
    """
    key = ["line", "brigade", *STOP, *by, "date"]
    dates = F.sequence(*[F.to_date(add_seconds("scheduled", s)) for s in (-window_s, window_s)])
    packed = departures.withColumn("date", F.explode(dates)).groupBy(*key).agg(
        F.collect_set(F.struct("scheduled", "service_day")).alias("planned")
    )

    def scored(p: Column) -> Column:
        away = F.abs(seconds_between(p["scheduled"], F.col("actual")))
        return F.struct(away.alias("away"), p["scheduled"].alias("scheduled"), p["service_day"].alias("service_day"))

    near = F.array_min(F.filter(F.transform("planned", scored), lambda s: s["away"] <= F.lit(float(window_s))))
    joined = passage_rows.withColumn("date", F.to_date("actual")).join(packed, key).withColumn("near", near)
    return joined.where(F.col("near").isNotNull()).select(
        *passage_rows.columns, "near.service_day", "near.scheduled",
        seconds_between(F.col("near.scheduled"), F.col("actual")).alias("delay_s"),
    )


def delay_history(positions: DataFrame, catalog_records: DataFrame, timetable: DataFrame, radius_m: float = 150,
                  window_s: float = 1800, tz: str = FEED_TZ) -> DataFrame:
    """Delay of every matched passage of the stored history, in seconds."""
    at_stops = reports_at_stops(positions, network_by_day(catalog_records, tz), radius_m)
    return match_departures(passages(at_stops), planned_departures(timetable), window_s).select(*DELAY_COLUMNS)


def keep_delays(delays: DataFrame, out: str | None = None) -> DataFrame:
    """``delays`` written as a table with one folder per service day, and read back.

    Rows are gathered by day before writing, in parts of even size, so a day has few files.
    """
    spark = delays.sparkSession
    out = out or workspace.new_output_dir(spark, "delay_history")
    rows = delays.hint("rebalance", "service_day")
    rows.write.mode("errorifexists").option("compression", "zstd").partitionBy("service_day").parquet(out)
    return spark.read.schema(delays.schema).parquet(out).select(*delays.columns)


def missed_departures(delays: DataFrame, positions: DataFrame, timetable: DataFrame) -> DataFrame:
    """Scheduled departures that no passage was matched to, among those within the time span of the reports."""
    first, last = reports(positions).agg(F.min("event_time"), F.max("event_time")).first()
    if first is None:
        return planned_departures(timetable).select(*DEPARTURE).limit(0)
    seen = F.col("scheduled").between(ntz(first), ntz(last))
    planned = planned_departures(timetable).select(*DEPARTURE).where(seen).distinct()
    return planned.join(delays.select(*DEPARTURE), DEPARTURE, "left_anti")


def stop_delay_profile(delays: DataFrame, timetable: DataFrame, catalog_records: DataFrame, as_of=PROFILE_AS_OF,
                       tz: str = FEED_TZ) -> DataFrame:
    """Mean delay and share of late passages for every stop of every route variant, in stop order.

    A passage counts for each variant that the timetable names for its departure.
    """
    named = planned_departures(timetable).where(F.col("variant").isNotNull()).distinct()
    key = ["line", "variant", *STOP]
    figures = delays.join(named, DEPARTURE).groupBy(*key).agg(
        F.count(F.lit(1)).alias("passages"), F.avg("delay_s").alias("mean_delay_s"),
        F.avg((F.col("delay_s") > LATE_AFTER_S).cast("double")).alias("late_share"),
    )
    order = Window.partitionBy("line", "variant").orderBy(*natural_order_keys("stop_numer"))
    route = network_as_of(catalog_records, as_of, tz).select(
        F.col("line_number").alias("line"), F.col("line_variant").alias("variant"), "stop_numer",
        F.col("nr_zespolu").alias("stop_group"), F.col("nr_przystanku").alias("pole"), "name",
    ).withColumn("position", F.row_number().over(order).cast("long"))
    return route.join(figures, key, "left").select(
        "line", "variant", "stop_numer", "position", *STOP, "name",
        F.coalesce("passages", F.lit(0)).cast("long").alias("passages"), "mean_delay_s", "late_share",
    )


def delay_by_weather(delays: DataFrame, readings: DataFrame) -> DataFrame:
    """Delays per hour beside the mean weather of that hour; hours without readings stay."""
    hours = delays.groupBy(hour_start("actual").alias("hour")).agg(
        F.count(F.lit(1)).alias("passages"), F.avg("delay_s").alias("mean_delay_s"),
        F.avg((F.col("delay_s") > LATE_AFTER_S).cast("double")).alias("late_share"),
    )
    known = lambda c: F.when(~F.isnan(c), F.col(c))
    mean = weather.weather_clean(readings).distinct().groupBy(hour_start("time").alias("hour")).agg(
        F.count(F.lit(1)).alias("readings"), F.avg(known("temperature")).alias("mean_temperature"),
        F.avg(known("wind_speed")).alias("mean_wind_speed"),
    )
    return hours.join(mean, "hour", "left").withColumn("readings", F.coalesce("readings", F.lit(0)).cast("long"))


def route_legs(network: DataFrame) -> DataFrame:
    """``line, from_group, to_group``: stop groups that follow each other in a variant, with the days they did."""
    order = Window.partitionBy("day", "line", "variant").orderBy(*natural_order_keys("stop_numer"))
    pairs = network.select(
        "day", "latest", "line", F.col("stop_group").alias("from_group"), F.lead("stop_group").over(order).alias("to_group")
    ).where(F.col("from_group").isNotNull() & F.col("to_group").isNotNull())
    return as_ranges(pairs, ["line", "from_group", "to_group"])


def leg_times(at_stops: DataFrame) -> DataFrame:
    """Travel of a vehicle from one stop group to the next it visited on the same line and brigade.

    The last report at any stop before a visit begins is the departure from the visit before.
    """
    visit = ["line", "brigade", "stop_group"]
    n = at_stops.count()
    rows = changes(at_stops, visit, n).withColumn("at_stop", F.col("stop_group").isNotNull())
    rows = rows.withColumn("own", F.struct(*visit, "event_time"))
    last = latest_marked_before(rows, ["VehicleNumber"], "event_time", "at_stop", "own", F.to_date("event_time"), out="last", rows=n)
    same_duty = (F.col("last.line") == F.col("line")) & (F.col("last.brigade") == F.col("brigade"))
    return last.where(F.col("starts") & same_duty).select(
        "line", F.col("last.stop_group").alias("from_group"), F.col("stop_group").alias("to_group"),
        F.col("last.event_time").alias("departure"), seconds_between(F.col("last.event_time"), F.col("event_time")).alias("travel_s"),
    )


def route_leg_times(positions: DataFrame, catalog_records: DataFrame, radius_m: float = 150, tz: str = FEED_TZ) -> DataFrame:
    """Real travel times between neighbouring stop groups of each line by hour of departure: median and 90th percentile."""
    network = workspace.materialize(network_by_day(catalog_records, tz))
    legs = leg_times(reports_at_stops(positions, network, radius_m)).withColumn("day", F.to_date("departure"))
    known = legs.join(route_legs(network), ["line", "from_group", "to_group"]).where("day between first_day and last_day")
    group = ["line", "from_group", "to_group", "hour_of_day"]
    ranged = ranked_counts(known.withColumn("hour_of_day", F.hour("departure")), "travel_s", group)
    return ranged.groupBy(*group).agg(
        F.max("n").alias("legs"), F.max(F.when(holds_rank(50), F.col("travel_s"))).alias("median_s"),
        F.max(F.when(holds_rank(90), F.col("travel_s"))).alias("p90_s"),
    )


def delay_history_job(spark: SparkSession, tables: str, radius_m: float = 150, window_s: float = 1800) -> DataFrame:
    """The delays of the whole stored history, as the table they are kept in."""
    return keep_delays(delay_history(
        feeds.position_log(spark, tables), feeds.catalog_feed(spark, tables), feeds.timetable_log(spark, tables),
        radius_m, window_s,
    ))


def missed_departures_job(spark: SparkSession, tables: str) -> DataFrame:
    delays = delay_history_job(spark, tables)
    return missed_departures(delays, feeds.position_log(spark, tables), feeds.timetable_log(spark, tables))


def stop_delay_profile_job(spark: SparkSession, tables: str, as_of=PROFILE_AS_OF) -> DataFrame:
    delays = delay_history_job(spark, tables)
    return stop_delay_profile(delays, feeds.timetable_log(spark, tables), feeds.catalog_feed(spark, tables), as_of)


def delay_by_weather_job(spark: SparkSession, tables: str) -> DataFrame:
    return delay_by_weather(delay_history_job(spark, tables), feeds.weather_log(spark, tables))


def route_leg_times_job(spark: SparkSession, tables: str) -> DataFrame:
    return route_leg_times(feeds.position_log(spark, tables), feeds.catalog_feed(spark, tables))


# Reference SQL (DuckDB) of the queries above, with their default parameters.

_LOGGED_REPORTS = f"""WITH {_q.POSITIONS},
one_report AS (
  SELECT * FROM (
    SELECT vehicle, event_time, Lines, Brigade, Lat, Lon, row_number() OVER (
      PARTITION BY vehicle, event_time
      ORDER BY Lines DESC NULLS LAST, Brigade DESC NULLS LAST, Lat DESC NULLS LAST, Lon DESC NULLS LAST) AS rn
    FROM pos_rows WHERE vehicle IS NOT NULL AND event_time IS NOT NULL
  ) WHERE rn = 1 AND Lines IS NOT NULL AND Brigade IS NOT NULL AND Lat IS NOT NULL AND Lon IS NOT NULL
)"""


def _daily_records(topic: str, name: str) -> str:
    """The records of ``topic`` in force at 23:59:59 of every date of a report."""
    return f"""
{name}_all AS (SELECT DISTINCT ON (topic, partition, "offset") * FROM catalog_feed WHERE topic = '{topic}'),
{name} AS (
  SELECT day, partition, "offset" FROM (
    SELECT d.day, r.partition, r."offset",
           row_number() OVER (PARTITION BY d.day, r.partition ORDER BY r.timestamp DESC, r."offset" DESC) AS rn
    FROM (SELECT DISTINCT CAST(event_time AS DATE) AS day FROM one_report) d
    JOIN {name}_all r ON {_q.local('r.timestamp')} <= d.day + INTERVAL '23:59:59'
  ) WHERE rn = 1
)"""


_AT_STOPS = f"""{_LOGGED_REPORTS},
{_daily_records('stops', 'stops_on')},
{_daily_records('routes', 'routes_on')},
{_q.stop_entries('stops_on_all', 'entries')},
{_q.route_rows('routes_on_all', 'route_rows')},
day_stops AS (
  SELECT * FROM (
    SELECT day, zespol, slupek, TRY_CAST(trim(szer_geo) AS DOUBLE) AS lat, TRY_CAST(trim(dlug_geo) AS DOUBLE) AS lon,
           row_number() OVER (PARTITION BY day, zespol, slupek
                              ORDER BY timestamp DESC, partition DESC, "offset" DESC, pos DESC) AS rn
    FROM entries JOIN stops_on USING (partition, "offset") WHERE zespol IS NOT NULL AND slupek IS NOT NULL
  ) WHERE rn = 1
),
day_routes AS (
  SELECT * FROM (
    SELECT day, line_number AS line, line_variant AS variant, stop_numer, nr_zespolu, nr_przystanku,
           row_number() OVER (PARTITION BY day, line_number, line_variant, stop_numer
                              ORDER BY timestamp DESC, partition DESC, "offset" DESC) AS rn
    FROM route_rows JOIN routes_on USING (partition, "offset")
  ) WHERE rn = 1
),
line_stops AS (
  SELECT DISTINCT r.day, r.line, s.zespol, s.slupek, s.lat, s.lon
  FROM day_routes r JOIN day_stops s ON s.day = r.day AND s.zespol = r.nr_zespolu AND s.slupek = r.nr_przystanku
  WHERE s.lat IS NOT NULL AND s.lon IS NOT NULL
),
near AS (
  SELECT vehicle, event_time, zespol, slupek, row_number() OVER (
    PARTITION BY vehicle, event_time ORDER BY distance, zespol, slupek) AS rn
  FROM (
    SELECT p.vehicle, p.event_time, s.zespol, s.slupek,
           {_q.haversine('CAST(p.Lat AS DOUBLE)', 'CAST(p.Lon AS DOUBLE)', 's.lat', 's.lon')} AS distance
    FROM one_report p JOIN line_stops s ON s.line = p.Lines AND s.day = CAST(p.event_time AS DATE)
  ) WHERE distance <= 150
),
at_stops AS (
  SELECT p.vehicle, p.event_time, p.Lines AS line, p.Brigade AS brigade, n.zespol AS stop_group, n.slupek AS pole
  FROM one_report p
  LEFT JOIN (SELECT * FROM near WHERE rn = 1) n ON n.vehicle = p.vehicle AND n.event_time = p.event_time
)"""

_PLANNED = """
planned AS (
  SELECT service_day, line, brigade, stop_group, pole, variant,
         CAST(service_day AS TIMESTAMP)
         + to_seconds(CAST(split_part(time, ':', 1) AS INTEGER) * 3600 + CAST(split_part(time, ':', 2) AS INTEGER) * 60
                      + CAST(split_part(time, ':', 3) AS INTEGER)) AS scheduled
  FROM timetable_log
  WHERE regexp_full_match(time, '[0-9]{1,3}:[0-5][0-9]:[0-5][0-9]') AND line IS NOT NULL AND brigade IS NOT NULL
    AND stop_group IS NOT NULL AND pole IS NOT NULL
    AND regexp_full_match(service_day, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(service_day AS DATE) IS NOT NULL
)"""

DELAYS_SQL_CTES = f"""{_AT_STOPS},{_PLANNED},
ordered AS (
  SELECT *, lag((line, brigade, stop_group, pole)) OVER (PARTITION BY vehicle ORDER BY event_time) AS before FROM at_stops
),
passages AS (
  SELECT vehicle, line, brigade, stop_group, pole, event_time AS actual FROM ordered
  WHERE stop_group IS NOT NULL AND before IS DISTINCT FROM (line, brigade, stop_group, pole)
),
delays AS (
  SELECT service_day, vehicle AS VehicleNumber, line, brigade, stop_group, pole, actual, scheduled,
         epoch(actual) - epoch(scheduled) AS delay_s
  FROM (
    SELECT p.*, s.service_day, s.scheduled, row_number() OVER (
      PARTITION BY p.vehicle, p.actual
      ORDER BY abs(epoch(p.actual) - epoch(s.scheduled)), s.scheduled, s.service_day) AS rn
    FROM passages p JOIN planned s USING (line, brigade, stop_group, pole)
    WHERE abs(epoch(p.actual) - epoch(s.scheduled)) <= 1800
  ) WHERE rn = 1
)"""

DELAY_HISTORY_SQL = f"{DELAYS_SQL_CTES} SELECT * FROM delays"

MISSED_DEPARTURES_SQL = f"""{DELAYS_SQL_CTES}
SELECT DISTINCT service_day, line, brigade, stop_group, pole, scheduled FROM planned p
WHERE scheduled BETWEEN (SELECT min(event_time) FROM pos_rows WHERE vehicle IS NOT NULL)
                    AND (SELECT max(event_time) FROM pos_rows WHERE vehicle IS NOT NULL)
  AND NOT EXISTS (SELECT 1 FROM delays d
                  WHERE (d.service_day, d.line, d.brigade, d.stop_group, d.pole, d.scheduled)
                      = (p.service_day, p.line, p.brigade, p.stop_group, p.pole, p.scheduled))"""

STOP_DELAY_PROFILE_SQL = f"""{DELAYS_SQL_CTES},
network AS ({NETWORK_AS_OF_SQL.replace(DEFAULT_AS_OF, PROFILE_AS_OF)}),
named AS (
  SELECT n.variant, d.* FROM delays d
  JOIN (SELECT DISTINCT * FROM planned WHERE variant IS NOT NULL) n
    USING (service_day, line, brigade, stop_group, pole, scheduled)
)
SELECT n.line_number AS line, n.line_variant AS variant, n.stop_numer,
       row_number() OVER (PARTITION BY n.line_number, n.line_variant
                          ORDER BY CASE WHEN regexp_full_match(n.stop_numer, '[0-9]+') THEN 0 ELSE 1 END,
                                   TRY_CAST(n.stop_numer AS HUGEINT), n.stop_numer) AS position,
       n.nr_zespolu AS stop_group, n.nr_przystanku AS pole, n.name,
       coalesce(f.passages, 0) AS passages, f.mean_delay_s, f.late_share
FROM network n
LEFT JOIN (
  SELECT line, variant, stop_group, pole, count(*) AS passages, avg(delay_s) AS mean_delay_s,
         avg(CASE WHEN delay_s > {LATE_AFTER_S} THEN 1.0 ELSE 0.0 END) AS late_share
  FROM named GROUP BY ALL
) f ON (f.line, f.variant, f.stop_group, f.pole) = (n.line_number, n.line_variant, n.nr_zespolu, n.nr_przystanku)"""

DELAY_BY_WEATHER_SQL = f"""{DELAYS_SQL_CTES}, {_q.WEATHER},
hours AS (
  SELECT date_trunc('hour', actual) AS hour, count(*) AS passages, avg(delay_s) AS mean_delay_s,
         avg(CASE WHEN delay_s > {LATE_AFTER_S} THEN 1.0 ELSE 0.0 END) AS late_share
  FROM delays GROUP BY 1
),
means AS (
  SELECT date_trunc('hour', time) AS hour, count(*) AS readings,
         avg(temperature) FILTER (WHERE NOT isnan(temperature)) AS mean_temperature,
         avg(wind_speed) FILTER (WHERE NOT isnan(wind_speed)) AS mean_wind_speed
  FROM (SELECT DISTINCT * FROM readings) GROUP BY 1
)
SELECT h.*, coalesce(m.readings, 0) AS readings, m.mean_temperature, m.mean_wind_speed
FROM hours h LEFT JOIN means m USING (hour)"""

ROUTE_LEG_TIMES_SQL = f"""{_AT_STOPS},
ordered AS (
  SELECT *, lag((line, brigade, stop_group)) OVER (PARTITION BY vehicle ORDER BY event_time) AS before FROM at_stops
),
numbered AS (
  SELECT *, sum(CASE WHEN stop_group IS NOT NULL AND before IS DISTINCT FROM (line, brigade, stop_group) THEN 1 ELSE 0 END)
              OVER (PARTITION BY vehicle ORDER BY event_time) AS visit
  FROM ordered
),
visits AS (
  SELECT vehicle, visit, line, brigade, stop_group, min(event_time) AS arrival, max(event_time) AS departure
  FROM numbered WHERE stop_group IS NOT NULL GROUP BY ALL
),
legs AS (
  SELECT a.line, a.stop_group AS from_group, b.stop_group AS to_group, a.departure,
         epoch(b.arrival) - epoch(a.departure) AS travel_s
  FROM visits a JOIN visits b ON b.vehicle = a.vehicle AND b.visit = a.visit + 1 AND b.line = a.line AND b.brigade = a.brigade
),
neighbours AS (
  SELECT DISTINCT day, line, nr_zespolu AS from_group, next_group AS to_group FROM (
    SELECT *, lead(nr_zespolu) OVER (PARTITION BY day, line, variant
                                     ORDER BY CASE WHEN regexp_full_match(stop_numer, '[0-9]+') THEN 0 ELSE 1 END,
                                              TRY_CAST(stop_numer AS HUGEINT), stop_numer) AS next_group
    FROM day_routes)
),
ranked AS (
  SELECT line, from_group, to_group, hour(departure) AS hour_of_day, travel_s,
         row_number() OVER (PARTITION BY line, from_group, to_group, hour(departure) ORDER BY travel_s) - 1 AS idx,
         count(*) OVER (PARTITION BY line, from_group, to_group, hour(departure)) AS n
  FROM legs l JOIN neighbours k USING (line, from_group, to_group) WHERE k.day = CAST(l.departure AS DATE)
)
SELECT line, from_group, to_group, hour_of_day, count(*) AS legs,
       max(CASE WHEN idx = CAST(floor(0.5 * n) AS BIGINT) THEN travel_s END) AS median_s,
       max(CASE WHEN idx = CAST(floor(0.9 * n) AS BIGINT) THEN travel_s END) AS p90_s
FROM ranked GROUP BY line, from_group, to_group, hour_of_day"""
