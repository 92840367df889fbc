"""Delay estimate: vehicle passages at route stops matched to the timetable.

1. Positions: decoded elements of all location records, complete ones only,
   identical elements once.
2. Each position belongs to its nearest stop among the route stops of its
   line, if within ``radius_m`` (grid-indexed candidate arrays, no pair table).
3. A passage is a maximal run of one vehicle's time-ordered positions at one
   stop; its actual time is the run's first report.
4. Each passage takes the nearest scheduled departure of the same line,
   brigade, stop group and pole within ``window_s`` (ties: the earlier one).
   Departures of one key are packed into a small sorted array (one brigade at
   one pole in one day), so the match is an equi-join plus an array scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from transitlake.functions.times import (
    FEED_TZ, add_seconds, clock_seconds, hour_start, instant_of_local, ntz, seconds_between, service_day_start,
)
from transitlake.operators.nearest import nearest_on_line
from transitlake.operators.percentiles import holds_rank, ranked_counts
from transitlake.operators.series import latest_marked_before, previous_in_series
from transitlake.operators.snapshots import catalog_records_at
from transitlake.plans import sql_fragments as _q
from transitlake.plans.catalog import DEFAULT_AS_OF, TIMETABLE_SQL_CTES, last_entry_per_stop
from transitlake.plans.history import latest_position_per_vehicle
from transitlake.functions.text import as_double
from transitlake.sources import decode, feeds, workspace

SERVICE_DAY = "2025-03-05"
LATE_AFTER_S = 180
EARLY_BEFORE_S = 60


def complete(rows: DataFrame) -> DataFrame:
    """Distinct decoded elements with time, position, line, brigade and vehicle all present."""
    for c in ["event_time", "Lat", "Lon", "Lines", "Brigade", "VehicleNumber"]:
        rows = rows.where(F.col(c).isNotNull())
    return rows.select(*feeds.POSITION_FIELDS, "event_time").distinct()


def complete_positions(location_records: DataFrame) -> DataFrame:
    """Complete elements of the location records, identical ones once."""
    return complete(decode.decode_positions(feeds.unique_records(location_records), unique=True))


def line_stops_on_day(catalog_records: DataFrame, service_day: str, tz: str = FEED_TZ) -> DataFrame:
    """(line, zespol, slupek, lat, lon) of route stops found in the stop catalogue of the day."""
    window = dict(as_of=f"{service_day} 23:59:59.999999", tz=tz, not_before=f"{service_day} 00:00:00")
    routes = decode.flatten_routes(catalog_records_at(catalog_records, feeds.ROUTES_TOPIC, **window))
    stops = last_entry_per_stop(decode.decode_stops(catalog_records_at(catalog_records, feeds.STOPS_TOPIC, **window)))
    served = routes.select(F.col("line_number").alias("line"), "nr_zespolu", "nr_przystanku").distinct()
    joined = served.join(
        stops, (served["nr_zespolu"] == stops["zespol"]) & (served["nr_przystanku"] == stops["slupek"]), "inner"
    )
    return joined.select(
        "line", "zespol", "slupek", as_double("szer_geo").alias("lat"), as_double("dlug_geo").alias("lon")
    )


def tag_stops(positions: DataFrame, line_stops: DataFrame, radius_m: float = 150) -> DataFrame:
    """Every position with its nearest stop (``stop``, NULL when none is within ``radius_m``)."""
    tagged = nearest_on_line(
        positions, line_stops,
        point_line="Lines", point_lat="Lat", point_lon="Lon",
        cand_line="line", cand_lat="lat", cand_lon="lon",
        key_cols=["zespol", "slupek"], radius_m=radius_m, keep_unmatched=True,
    ).withColumn("stop", F.when(F.col("near_zespol").isNotNull(), F.struct("near_zespol", "near_slupek")))
    # Order within a vehicle: time, then the remaining fields so equal times order deterministically.
    return tagged.select(
        "VehicleNumber", "Lines", "Brigade", "event_time", "stop",
        F.struct("event_time", "Lat", "Lon", "Lines", "Brigade", "Time").alias("_ord"),
    )


def _stop_runs(tagged: DataFrame) -> DataFrame:
    """Tagged positions with ``starts`` = it opens a run.

    A run is a maximal sequence of one vehicle's time-ordered positions at one
    stop; a position at another stop or at none ends it.
    """
    # The scan below reads its input twice; store it once instead of decoding and matching twice.
    tagged = workspace.materialize(tagged)
    with_prev = previous_in_series(
        tagged, ["VehicleNumber"], "_ord", ["stop"], hour_start("event_time"), out="prev"
    )
    opens = F.col("stop").isNotNull() & (F.col("prev").isNull() | ~F.col("prev.stop").eqNullSafe(F.col("stop")))
    return with_prev.withColumn("starts", opens).drop("prev")


def tagged_passages(tagged: DataFrame) -> DataFrame:
    """First report of every maximal run of a vehicle's tagged positions at one stop."""
    starts = _stop_runs(tagged).where(F.col("starts"))
    return starts.select(
        "VehicleNumber", F.col("Lines").alias("line"), F.col("Brigade").alias("brigade"),
        F.col("stop.near_zespol").alias("stop_group"), F.col("stop.near_slupek").alias("pole"),
        F.col("event_time").alias("actual"),
    )


def passages(positions: DataFrame, line_stops: DataFrame, radius_m: float = 150) -> DataFrame:
    """First report of every maximal run of a vehicle's positions at one stop."""
    return tagged_passages(tag_stops(positions, line_stops, radius_m))


def dwell_times(location_records: DataFrame, catalog_records: DataFrame, radius_m: float = 150,
                service_day: str = SERVICE_DAY, tz: str = FEED_TZ) -> DataFrame:
    """How long vehicles stand at stops: first and last report of every passage run.

    Each position of a run finds its run's first report (the latest run start
    at or before it, carried across hourly buckets), then the runs are
    aggregated: arrival, departure, reports and dwell in seconds. Runs that
    begin on another day than ``service_day`` are left out.
    """
    line_stops = line_stops_on_day(catalog_records, service_day, tz)
    runs = _stop_runs(tag_stops(complete_positions(location_records), line_stops, radius_m))
    opened = latest_marked_before(runs, ["VehicleNumber"], "_ord", "starts", "_ord",
                                  hour_start("event_time"), out="opened")
    at_stop = opened.where(F.col("stop").isNotNull()).withColumn(
        "run", F.when(F.col("starts"), F.col("_ord")).otherwise(F.col("opened"))
    )
    per_run = at_stop.groupBy("VehicleNumber", "run").agg(
        F.min_by(F.struct("Lines", "Brigade", "stop"), F.col("_ord")).alias("first"),
        F.max("event_time").alias("departure"),
        F.count(F.lit(1)).alias("reports"),
    ).withColumn("arrival", F.col("run.event_time"))
    return per_run.where(F.to_date("arrival") == F.lit(service_day).cast("date")).select(
        "VehicleNumber", F.col("first.Lines").alias("line"), F.col("first.Brigade").alias("brigade"),
        F.col("first.stop.near_zespol").alias("stop_group"), F.col("first.stop.near_slupek").alias("pole"),
        "arrival", "departure", "reports", seconds_between("arrival", "departure").alias("dwell_s"),
    )


def stop_dwell_summary(dwells: DataFrame) -> DataFrame:
    """Dwell per line, stop and hour of arrival: runs, median and 90th rank percentile, longest.

    One table of (group, dwell) counts with running sums gives every figure.
    """
    group = ["line", "stop_group", "pole", "hour"]
    rows = dwells.withColumn("hour", hour_start("arrival"))
    ranged = ranked_counts(rows, "dwell_s", group)
    return ranged.groupBy(*group).agg(
        F.max("n").alias("runs"),
        F.max(F.when(holds_rank(50), F.col("dwell_s"))).alias("p50_dwell_s"),
        F.max(F.when(holds_rank(90), F.col("dwell_s"))).alias("p90_dwell_s"),
        F.max("dwell_s").alias("max_dwell_s"),
    )


def departures(catalog_records: DataFrame, service_day: str = SERVICE_DAY) -> DataFrame:
    """Scheduled departures (line, brigade, stop_group, pole, scheduled) of the timetable records."""
    deps = decode.decode_timetable(feeds.topic_records(catalog_records, feeds.TIMETABLE_TOPIC))
    sched = add_seconds(service_day_start(service_day), clock_seconds("time"))
    return deps.select("line", "brigade", "stop_group", "pole", sched.alias("scheduled")).where(
        F.col("scheduled").isNotNull()
    )


def match_schedule(passage_rows: DataFrame, departure_rows: DataFrame, window_s: float = 1800) -> DataFrame:
    """Each passage with the nearest scheduled time within ``window_s`` (ties: earlier); unmatched dropped."""
    key = ["line", "brigade", "stop_group", "pole"]
    packed = departure_rows.groupBy(*key).agg(F.array_sort(F.collect_set("scheduled")).alias("times"))
    joined = passage_rows.join(packed, key, "inner")

    def scored(t):
        return F.struct(F.abs(seconds_between(t, F.col("actual"))).alias("d"), t.alias("t"))

    near = F.array_min(F.filter(F.transform("times", scored), lambda s: s.getField("d") <= F.lit(float(window_s))))
    best = joined.withColumn("_m", near).where(F.col("_m").isNotNull())
    return best.select(
        "VehicleNumber", "line", "brigade", "stop_group", "pole", "actual",
        F.col("_m.t").alias("scheduled"),
        seconds_between(F.col("_m.t"), F.col("actual")).alias("delay_s"),
    )


def delay_estimate(location_records: DataFrame, catalog_records: DataFrame, radius_m: float = 150,
                   window_s: float = 1800, service_day: str = SERVICE_DAY, tz: str = FEED_TZ) -> DataFrame:
    """Delay of every matched passage: actual minus scheduled, in seconds."""
    runs = passages(complete_positions(location_records), line_stops_on_day(catalog_records, service_day, tz), radius_m)
    return match_schedule(runs, departures(catalog_records, service_day), window_s)


def line_delay_summary(delays: DataFrame) -> DataFrame:
    """Per line: matched passages, mean delay, rank percentiles 50 and 90, share later than 3 minutes.

    Everything comes from one table of (line, delay) counts with running
    sums, so the delays are read once and no two branches are joined.
    """
    ranged = ranked_counts(delays, "delay_s", ["line"])
    weighted = F.col("delay_s") * F.col("_c")
    return ranged.groupBy("line").agg(
        F.max("n").alias("passages"),
        (F.sum(weighted) / F.max("n")).alias("mean_delay_s"),
        F.max(F.when(holds_rank(50), F.col("delay_s"))).alias("p50_delay_s"),
        F.max(F.when(holds_rank(90), F.col("delay_s"))).alias("p90_delay_s"),
        (F.sum(F.when(F.col("delay_s") > F.lit(float(LATE_AFTER_S)), F.col("_c")).otherwise(0)) / F.max("n"))
        .alias("late_share"),
    )


def line_punctuality_by_hour(delays: DataFrame) -> DataFrame:
    """Punctuality per line and hour of the scheduled time.

    Matched passages, mean delay, and the shares later than three minutes and
    earlier than one minute (the usual punctuality bands).
    """
    late = F.col("delay_s") > F.lit(float(LATE_AFTER_S))
    early = F.col("delay_s") < F.lit(-float(EARLY_BEFORE_S))
    return delays.groupBy("line", hour_start("scheduled").alias("hour")).agg(
        F.count(F.lit(1)).alias("passages"),
        F.avg("delay_s").alias("mean_delay_s"),
        F.avg(late.cast("double")).alias("late_share"),
        F.avg(early.cast("double")).alias("early_share"),
    )


def stop_headways(location_records: DataFrame, catalog_records: DataFrame, radius_m: float = 150,
                  service_day: str = SERVICE_DAY, tz: str = FEED_TZ) -> DataFrame:
    """Spacing of a line's passages at each of its stops: how regular the service is, and where vehicles bunch.

    Passages are those of the delay estimate (first report of a vehicle's run
    at a stop), matched or not to the timetable. Per (line, stop group, pole)
    the passages are ordered by time; a headway is the time from the previous
    passage. The window sees one stop of one line on one day.
    """
    runs = passages(complete_positions(location_records), line_stops_on_day(catalog_records, service_day, tz), radius_m)
    runs = runs.where(F.to_date("actual") == F.lit(service_day).cast("date"))
    stop = ["line", "stop_group", "pole"]
    order = Window.partitionBy(*stop).orderBy("actual", "VehicleNumber")
    gaps = runs.withColumn("headway_s", seconds_between(F.lag("actual").over(order), F.col("actual")))
    counts = gaps.groupBy(*stop).agg(F.count(F.lit(1)).alias("passages"), F.max("headway_s").alias("max_headway_s"))
    ranged = ranked_counts(gaps, "headway_s", stop)
    stats = ranged.groupBy(*stop).agg(
        (F.sum(F.col("headway_s") * F.col("_c")) / F.max("n")).alias("mean_headway_s"),
        F.max(F.when(holds_rank(50), F.col("headway_s"))).alias("p50_headway_s"),
    )
    return counts.join(stats, stop, "left").select(
        *stop, "passages", "mean_headway_s", "p50_headway_s", "max_headway_s"
    )


def timetable_coverage(location_records: DataFrame, catalog_records: DataFrame,
                       service_day: str = SERVICE_DAY) -> DataFrame:
    """Per (line, brigade): vehicles seen reporting on the service day and scheduled departures.

    A brigade with vehicles but no departures cannot be matched by the delay
    estimate; one with departures but no vehicles did not report.
    """
    rows = decode.decode_positions(feeds.unique_records(location_records), ["Lines", "Brigade", "VehicleNumber", "Time"],
                                   unique=True)
    seen = rows.where(
        F.col("Lines").isNotNull() & F.col("Brigade").isNotNull() & F.col("VehicleNumber").isNotNull()
        & (F.to_date("event_time") == F.lit(service_day).cast("date"))
    ).groupBy(F.col("Lines").alias("line"), F.col("Brigade").alias("brigade")).agg(
        F.count_distinct("VehicleNumber").alias("vehicles")
    )
    deps = decode.decode_timetable(feeds.topic_records(catalog_records, feeds.TIMETABLE_TOPIC))
    planned = deps.where(F.col("line").isNotNull() & F.col("brigade").isNotNull()).select(
        "line", "brigade", "stop_group", "pole", "time"
    ).distinct().groupBy("line", "brigade").agg(F.count(F.lit(1)).alias("departures"))
    both = seen.join(planned, ["line", "brigade"], "full")
    return both.select(
        "line", "brigade",
        F.coalesce("vehicles", F.lit(0)).cast("long").alias("vehicles"),
        F.coalesce("departures", F.lit(0)).cast("long").alias("departures"),
    )


def live_delay_board(location_records: DataFrame, catalog_records: DataFrame, as_of=DEFAULT_AS_OF, max_age_s: float = 30,
                     service_day: str = SERVICE_DAY, tz: str = FEED_TZ) -> DataFrame:
    """Every vehicle reporting at ``as_of``, with the last stop it passed until then and its delay there.

    Only records received by that moment are used. Passages are searched for
    the vehicles on the board alone. A vehicle without a matched passage on its
    present line and brigade stays, with nulls.
    """
    known = location_records.where(F.col("timestamp") <= instant_of_local(as_of, tz))
    latest = latest_position_per_vehicle(known, as_of, tz)
    board = workspace.materialize(latest.where(F.col("event_time") >= add_seconds(ntz(as_of), -float(max_age_s))).select(
        "VehicleNumber", F.col("Lines").alias("line"), F.col("Brigade").alias("brigade"), "Lat", "Lon", "event_time"
    ))
    positions = complete_positions(known).join(board.select("VehicleNumber"), "VehicleNumber", "left_semi")
    runs = passages(positions, line_stops_on_day(catalog_records, service_day, tz))
    delays = match_schedule(runs.where(F.col("actual") <= ntz(as_of)), departures(catalog_records, service_day))
    duty = ["VehicleNumber", "line", "brigade"]
    passage = ["stop_group", "pole", "actual", "scheduled", "delay_s"]
    nearest_first = F.struct(seconds_between("actual", ntz(as_of)), "stop_group", "pole")
    last = delays.groupBy(*duty).agg(F.min_by(F.struct(*passage), nearest_first).alias("last"))
    return board.join(last, duty, "left").select(*duty, "Lat", "Lon", "event_time", *[f"last.{c}" for c in passage])


def live_delay_board_job(spark: SparkSession, tables: str, as_of=DEFAULT_AS_OF, max_age_s: float = 30) -> DataFrame:
    return live_delay_board(feeds.location_feed(spark, tables), feeds.catalog_feed(spark, tables), as_of, max_age_s)


def delay_estimate_job(spark: SparkSession, tables: str, radius_m: float = 150, window_s: float = 1800) -> DataFrame:
    return delay_estimate(feeds.location_feed(spark, tables), feeds.catalog_feed(spark, tables), radius_m, window_s)


def line_delay_summary_job(spark: SparkSession, tables: str) -> DataFrame:
    return line_delay_summary(delay_estimate_job(spark, tables))


def line_punctuality_by_hour_job(spark: SparkSession, tables: str) -> DataFrame:
    return line_punctuality_by_hour(delay_estimate_job(spark, tables))


def stop_headways_job(spark: SparkSession, tables: str, radius_m: float = 150) -> DataFrame:
    return stop_headways(feeds.location_feed(spark, tables), feeds.catalog_feed(spark, tables), radius_m)


def dwell_times_job(spark: SparkSession, tables: str, radius_m: float = 150) -> DataFrame:
    return dwell_times(feeds.location_feed(spark, tables), feeds.catalog_feed(spark, tables), radius_m)


def stop_dwell_summary_job(spark: SparkSession, tables: str) -> DataFrame:
    return stop_dwell_summary(dwell_times_job(spark, tables))


def timetable_coverage_job(spark: SparkSession, tables: str) -> DataFrame:
    return timetable_coverage(feeds.location_feed(spark, tables), feeds.catalog_feed(spark, tables))


# Reference SQL (DuckDB) of the queries above, with their default parameters.



def _day_records(topic: str, name: str) -> str:
    return f"""
{name} AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY partition ORDER BY timestamp DESC, "offset" DESC) AS rn
    FROM (SELECT DISTINCT ON (topic, partition, "offset") * FROM catalog_feed WHERE topic = '{topic}')
    WHERE CAST({_q.local('timestamp')} AS DATE) = DATE '{SERVICE_DAY}'
  ) WHERE rn = 1
)"""


_PASSAGE_CTES = f"""WITH {_q.LOCATION},
{_day_records('routes', 'route_recs')},
{_day_records('stops', 'stop_recs')},
{_q.route_rows('route_recs', 'route_rows')},
{_q.stop_entries('stop_recs', 'stop_rows')},
{TIMETABLE_SQL_CTES},
last_stop AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY zespol, slupek
                                 ORDER BY timestamp DESC, partition DESC, "offset" DESC, pos DESC) AS rn
    FROM stop_rows WHERE zespol IS NOT NULL AND slupek IS NOT NULL
  ) WHERE rn = 1
),
line_stops AS (
  SELECT DISTINCT r.line_number AS line, s.zespol, s.slupek,
         TRY_CAST(trim(s.szer_geo) AS DOUBLE) AS lat, TRY_CAST(trim(s.dlug_geo) AS DOUBLE) AS lon
  FROM route_rows r JOIN last_stop s ON s.zespol = r.nr_zespolu AND s.slupek = r.nr_przystanku
),
positions AS (
  SELECT DISTINCT Lines, Lon, VehicleNumber, Time, Lat, Brigade, event_time FROM loc_rows
  WHERE event_time IS NOT NULL AND Lat IS NOT NULL AND Lon IS NOT NULL AND Lines IS NOT NULL
    AND Brigade IS NOT NULL AND VehicleNumber IS NOT NULL
),
near AS (
  SELECT p.*, s.zespol, s.slupek,
         row_number() OVER (PARTITION BY p.Lines, p.Lon, p.VehicleNumber, p.Time, p.Lat, p.Brigade, p.event_time
                            ORDER BY {_q.haversine('CAST(p.Lat AS DOUBLE)', 'CAST(p.Lon AS DOUBLE)', 's.lat', 's.lon')},
                                     s.zespol, s.slupek) AS rn
  FROM positions p JOIN line_stops s ON s.line = p.Lines
  WHERE s.lat IS NOT NULL AND s.lon IS NOT NULL
    AND {_q.haversine('CAST(p.Lat AS DOUBLE)', 'CAST(p.Lon AS DOUBLE)', 's.lat', 's.lon')} <= 150
),
tagged AS (
  SELECT p.*, n.zespol, n.slupek
  FROM positions p LEFT JOIN (SELECT * FROM near WHERE rn = 1) n
    ON n.Lines = p.Lines AND n.Lon = p.Lon AND n.VehicleNumber = p.VehicleNumber AND n.Time = p.Time
   AND n.Lat = p.Lat AND n.Brigade = p.Brigade AND n.event_time = p.event_time
),
ordered AS (
  SELECT *, lag((zespol, slupek)) OVER w AS prev_stop, row_number() OVER w AS k
  FROM tagged WINDOW w AS (PARTITION BY VehicleNumber ORDER BY event_time, Lat, Lon, Lines, Brigade, Time)
),
passages AS (
  SELECT VehicleNumber, Lines AS line, Brigade AS brigade, zespol AS stop_group, slupek AS pole, event_time AS actual
  FROM ordered WHERE zespol IS NOT NULL AND (k = 1 OR prev_stop IS DISTINCT FROM (zespol, slupek))
)"""

DWELL_TIMES_SQL = f"""{_PASSAGE_CTES},
numbered AS (
  SELECT *, sum(CASE WHEN zespol IS NOT NULL AND (k = 1 OR prev_stop IS DISTINCT FROM (zespol, slupek)) THEN 1 ELSE 0 END)
              OVER (PARTITION BY VehicleNumber ORDER BY event_time, Lat, Lon, Lines, Brigade, Time) AS run
  FROM ordered
),
runs AS (
  SELECT VehicleNumber, run, min(event_time) AS arrival, max(event_time) AS departure, count(*) AS reports,
         arg_min(Lines, (event_time, Lat, Lon, Lines, Brigade, Time)) AS line,
         arg_min(Brigade, (event_time, Lat, Lon, Lines, Brigade, Time)) AS brigade,
         arg_min(zespol, (event_time, Lat, Lon, Lines, Brigade, Time)) AS stop_group,
         arg_min(slupek, (event_time, Lat, Lon, Lines, Brigade, Time)) AS pole
  FROM numbered WHERE zespol IS NOT NULL GROUP BY VehicleNumber, run
)
SELECT VehicleNumber, line, brigade, stop_group, pole, arrival, departure, reports,
       epoch(departure) - epoch(arrival) AS dwell_s
FROM runs WHERE CAST(arrival AS DATE) = DATE '{SERVICE_DAY}'"""

DELAY_ESTIMATE_SQL = f"""{_PASSAGE_CTES},
sched AS (
  SELECT DISTINCT line, brigade, stop_group, pole,
         TIMESTAMP '{SERVICE_DAY} 00:00:00'
         + to_seconds(CAST(split_part(time, ':', 1) AS INTEGER) * 3600 + CAST(split_part(time, ':', 2) AS INTEGER) * 60
                      + CAST(split_part(time, ':', 3) AS INTEGER)) AS scheduled
  FROM deps WHERE regexp_full_match(time, '[0-9]{{1,3}}:[0-5][0-9]:[0-5][0-9]')
),
matched AS (
  SELECT p.*, s.scheduled,
         row_number() OVER (PARTITION BY p.VehicleNumber, p.line, p.brigade, p.stop_group, p.pole, p.actual
                            ORDER BY abs(epoch(p.actual) - epoch(s.scheduled)), s.scheduled) AS rn
  FROM passages p JOIN sched s
    ON s.line = p.line AND s.brigade = p.brigade AND s.stop_group = p.stop_group AND s.pole = p.pole
  WHERE abs(epoch(p.actual) - epoch(s.scheduled)) <= 1800
)
SELECT VehicleNumber, line, brigade, stop_group, pole, actual, scheduled, epoch(actual) - epoch(scheduled) AS delay_s
FROM matched WHERE rn = 1"""

LINE_DELAY_SUMMARY_SQL = f"""WITH delays AS ({DELAY_ESTIMATE_SQL}),
ranked AS (
  SELECT line, delay_s, row_number() OVER (PARTITION BY line ORDER BY delay_s) - 1 AS idx,
         count(*) OVER (PARTITION BY line) AS n
  FROM delays
)
SELECT line, count(*) AS passages, avg(delay_s) AS mean_delay_s,
       max(CASE WHEN idx = CAST(floor(0.5 * n) AS BIGINT) THEN delay_s END) AS p50_delay_s,
       max(CASE WHEN idx = CAST(floor(0.9 * n) AS BIGINT) THEN delay_s END) AS p90_delay_s,
       avg(CASE WHEN delay_s > {LATE_AFTER_S} THEN 1.0 ELSE 0.0 END) AS late_share
FROM ranked GROUP BY line"""

STOP_HEADWAYS_SQL = f"""{_PASSAGE_CTES},
gaps AS (
  SELECT line, stop_group, pole,
         epoch(actual) - epoch(lag(actual) OVER (PARTITION BY line, stop_group, pole ORDER BY actual, VehicleNumber))
           AS headway_s
  FROM passages WHERE CAST(actual AS DATE) = DATE '{SERVICE_DAY}'
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY line, stop_group, pole ORDER BY headway_s) - 1 AS idx,
         count(*) OVER (PARTITION BY line, stop_group, pole) AS g
  FROM gaps WHERE headway_s IS NOT NULL
)
SELECT c.line, c.stop_group, c.pole, c.passages, m.mean_headway_s, m.p50_headway_s, c.max_headway_s
FROM (SELECT line, stop_group, pole, count(*) AS passages, max(headway_s) AS max_headway_s
      FROM gaps GROUP BY ALL) c
LEFT JOIN (SELECT line, stop_group, pole, avg(headway_s) AS mean_headway_s,
                  max(CASE WHEN idx = CAST(floor(0.5 * g) AS BIGINT) THEN headway_s END) AS p50_headway_s
           FROM ranked GROUP BY ALL) m USING (line, stop_group, pole)"""

TIMETABLE_COVERAGE_SQL = f"""WITH {_q.LOCATION}, {TIMETABLE_SQL_CTES},
seen AS (
  SELECT Lines AS line, Brigade AS brigade, count(DISTINCT VehicleNumber) AS vehicles FROM loc_rows
  WHERE Lines IS NOT NULL AND Brigade IS NOT NULL AND VehicleNumber IS NOT NULL
    AND CAST(event_time AS DATE) = DATE '{SERVICE_DAY}'
  GROUP BY ALL
),
planned AS (
  SELECT line, brigade, count(*) AS departures
  FROM (SELECT DISTINCT line, brigade, stop_group, pole, time FROM deps
        WHERE line IS NOT NULL AND brigade IS NOT NULL)
  GROUP BY ALL
)
SELECT coalesce(s.line, p.line) AS line, coalesce(s.brigade, p.brigade) AS brigade,
       coalesce(s.vehicles, 0) AS vehicles, coalesce(p.departures, 0) AS departures
FROM seen s FULL OUTER JOIN planned p ON s.line = p.line AND s.brigade = p.brigade"""

STOP_DWELL_SUMMARY_SQL = f"""WITH dwells AS ({DWELL_TIMES_SQL}),
ranked AS (
  SELECT line, stop_group, pole, date_trunc('hour', arrival) AS hour, dwell_s,
         row_number() OVER (PARTITION BY line, stop_group, pole, date_trunc('hour', arrival) ORDER BY dwell_s) - 1
           AS idx,
         count(*) OVER (PARTITION BY line, stop_group, pole, date_trunc('hour', arrival)) AS n
  FROM dwells
)
SELECT line, stop_group, pole, hour, count(*) AS runs,
       max(CASE WHEN idx = CAST(floor(0.5 * n) AS BIGINT) THEN dwell_s END) AS p50_dwell_s,
       max(CASE WHEN idx = CAST(floor(0.9 * n) AS BIGINT) THEN dwell_s END) AS p90_dwell_s,
       max(dwell_s) AS max_dwell_s
FROM ranked GROUP BY line, stop_group, pole, hour"""

LINE_PUNCTUALITY_BY_HOUR_SQL = f"""WITH delays AS ({DELAY_ESTIMATE_SQL})
SELECT line, date_trunc('hour', scheduled) AS hour, count(*) AS passages, avg(delay_s) AS mean_delay_s,
       avg(CASE WHEN delay_s > {LATE_AFTER_S} THEN 1.0 ELSE 0.0 END) AS late_share,
       avg(CASE WHEN delay_s < -{EARLY_BEFORE_S} THEN 1.0 ELSE 0.0 END) AS early_share
FROM delays GROUP BY 1, 2"""


_KNOWN = f"FROM location_feed WHERE {_q.local('timestamp')} <= TIMESTAMP '{DEFAULT_AS_OF}' AND"

LIVE_DELAY_BOARD_SQL = f"""WITH delays AS ({DELAY_ESTIMATE_SQL}), {_q.LOCATION},
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY VehicleNumber
                                 ORDER BY event_time DESC, timestamp DESC, "offset" DESC, pos DESC, partition DESC) AS rn
    FROM loc_rows WHERE VehicleNumber IS NOT NULL AND event_time IS NOT NULL
  ) WHERE rn = 1 AND event_time >= TIMESTAMP '{DEFAULT_AS_OF}' - INTERVAL 30 SECOND
),
last_passage AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY VehicleNumber, line, brigade ORDER BY actual DESC, stop_group, pole) AS rn
    FROM delays WHERE actual <= TIMESTAMP '{DEFAULT_AS_OF}'
  ) WHERE rn = 1
)
SELECT l.VehicleNumber, l.Lines AS line, l.Brigade AS brigade, l.Lat, l.Lon, l.event_time,
       p.stop_group, p.pole, p.actual, p.scheduled, p.delay_s
FROM latest l
LEFT JOIN last_passage p ON p.VehicleNumber = l.VehicleNumber AND p.line = l.Lines AND p.brigade = l.Brigade
""".replace("FROM location_feed WHERE", _KNOWN)
