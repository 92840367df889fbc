"""Weather history: readings every ten minutes or so, with a digit processing
time ``yyyyMMddHHmm[ss[SSS]]``. Times are cut to the minute (first 12 digits).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from transitlake.functions.times import hour_start, minute_text, ntz, parse_minute_digits
from transitlake.sources import feeds, workspace
from transitlake.plans import sql_fragments as _q

DEFAULT_DAY = "2025-03-03"
DEFAULT_MINUTE = "2025-03-03 12:00:00"
# Fixed point where the city's wind vector is drawn (latitude, longitude).
CITY_POINT = (52.24, 21.0)


def readings(weather: DataFrame) -> DataFrame:
    """Readings with ``time`` = the minute of processingTime; cloud cover is left out."""
    return weather.select(
        "processingTime", parse_minute_digits("processingTime").alias("time"),
        "temperature", "wind_speed", "wind_angle",
    )


def weather_clean(weather: DataFrame) -> DataFrame:
    return readings(weather)


def _on_day(df: DataFrame, day: str) -> DataFrame:
    return df.where(F.to_date("time") == F.lit(day).cast("date"))


def weather_temperature_series(weather: DataFrame, day: str = DEFAULT_DAY) -> DataFrame:
    """Temperature points of one day at minute resolution; repeats and NULL temperatures stay."""
    return _on_day(readings(weather), day).select("time", "temperature")


def weather_time_options(weather: DataFrame, day: str = DEFAULT_DAY) -> DataFrame:
    """Entries of a time selector: place, ``HH:mm`` label and time of every reading of one day, repeats included."""
    order = Window.orderBy("time")  # the readings of one day
    return _on_day(readings(weather), day).select(
        (F.row_number().over(order) - 1).cast("long").alias("position"),
        F.substring(F.col("time").cast("string"), 12, 5).alias("label"),
        "time",
    )


def weather_hour_ticks(weather: DataFrame, day: str = DEFAULT_DAY) -> DataFrame:
    """Whole hours from the first reading's hour to one past the last reading's hour, both included."""
    extent = _on_day(readings(weather), day).agg(
        hour_start(F.min("time")).alias("a"),
        hour_start(F.max("time")).alias("b"),
    ).where(F.col("a").isNotNull())
    ticks = extent.select(
        F.explode(F.sequence("a", F.col("b") + F.expr("INTERVAL 1 HOUR"), F.expr("INTERVAL 1 HOUR"))).alias("tick")
    )
    return ticks.select("tick", F.substring(minute_text("tick"), 12, 5).alias("label"))


def temperature_chart(weather: DataFrame, day: str = DEFAULT_DAY) -> tuple[DataFrame, DataFrame]:
    """The two data sets of the temperature chart of a day: points and hourly ticks."""
    return weather_temperature_series(weather, day), weather_hour_ticks(weather, day)


def _components(df: DataFrame) -> list:
    rad = F.radians("wind_angle")
    return [
        (F.col("wind_speed") * F.cos(rad)).alias("u"),
        (F.col("wind_speed") * F.sin(rad)).alias("v"),
    ]


def wind_vectors(weather: DataFrame) -> DataFrame:
    """East (u) and north (v) wind components of every reading, at the city point."""
    r = readings(weather)
    return r.select(
        "processingTime", "time", *_components(r),
        F.lit(CITY_POINT[0]).alias("latitude"), F.lit(CITY_POINT[1]).alias("longitude"),
    )


def _day_range(r: DataFrame) -> DataFrame:
    """Per day the minimum and maximum wind speed (one small row per day)."""
    return r.where(F.col("time").isNotNull()).groupBy(F.to_date("time").alias("day")).agg(
        F.min("wind_speed").alias("lo"), F.max("wind_speed").alias("hi")
    )


def _scaled():
    span = F.col("hi") - F.col("lo")
    return F.when(span != 0, (F.col("wind_speed") - F.col("lo")) / span)


def wind_speed_scaled(weather: DataFrame) -> DataFrame:
    """Wind speed of every reading scaled to 0..1 by its day's minimum and maximum."""
    r = readings(weather).withColumn("day", F.to_date("time"))
    joined = r.join(_day_range(r), "day", "left")
    return joined.select("processingTime", "time", "wind_speed", _scaled().alias("scaled"))


def _pick_order():
    """Order among readings of one minute: smallest 14-digit time text, processingTime, then smallest values."""
    text = F.col("processingTime").cast("string")
    values = ("processingTime", "temperature", "wind_speed", "wind_angle")
    return F.struct(F.rpad(F.substring(text, 1, 14), 14, "0").alias("t14"), *values)


def weather_at_time(weather: DataFrame, t) -> DataFrame:
    """The reading of minute ``t``; several in that minute: the earliest by full digits."""
    r = readings(weather).where(F.col("time") == ntz(t))
    best = r.groupBy("time").agg(F.min_by(F.struct(*r.columns), _pick_order()).alias("b"))
    return best.select("b.processingTime", "b.time", "b.temperature", "b.wind_speed", "b.wind_angle")


def weather_time_extent(weather: DataFrame) -> DataFrame:
    """Per day: number of readings, first and last minute and distinct minutes."""
    r = readings(weather).where(F.col("time").isNotNull())
    per_minute = r.groupBy(F.to_date("time").alias("day"), "time").agg(F.count(F.lit(1)).alias("n"))
    return per_minute.groupBy("day").agg(
        F.sum("n").cast("long").alias("readings"), F.min("time").alias("first_time"),
        F.max("time").alias("last_time"), F.count(F.lit(1)).alias("minutes"),
    )


def wind_vector_view(weather: DataFrame, t, day: str = DEFAULT_DAY) -> DataFrame:
    """Wind vector of minute ``t`` of ``day`` at the city point, speed scaled to the day's range."""
    r = _on_day(readings(weather), day)
    chosen = r.where(F.col("time") == ntz(t)).groupBy("time").agg(
        F.min_by(F.struct(*r.columns), _pick_order()).alias("b")
    ).select("b.*")
    rng = r.agg(F.min("wind_speed").alias("lo"), F.max("wind_speed").alias("hi"))
    joined = chosen.crossJoin(rng)  # one chosen row with one range row
    return joined.select(
        "time", minute_text("time").alias("label"),
        F.lit(CITY_POINT[0]).alias("latitude"), F.lit(CITY_POINT[1]).alias("longitude"),
        "wind_speed", *_components(joined), _scaled().alias("scaled"),
    )


# Files by day.

def _committed_loads(spark: SparkSession, store: str) -> list[str]:
    """Complete loads of the store, the latest first."""
    loads = [f"{store}/{name}" for name in workspace.list_dirs(spark, store)]
    return [load for load in reversed(loads) if workspace.exists(spark, f"{load}/_SUCCESS")]


def _day_folder(spark: SparkSession, store: str, day: str) -> str | None:
    """The folder with the present readings of ``day`` (yyyyMMdd)."""
    folders = (f"{load}/day={day}" for load in _committed_loads(spark, store))
    return next((folder for folder in folders if workspace.exists(spark, folder)), None)


def store_weather_days(weather: DataFrame, store: str) -> list[str]:
    """Keep readings in files whose path names their day, ``<store>/load=<n>/day=<yyyyMMdd>/digest=<...>``.

    Only days that are new or differ from what is stored are written, as one
    more load; readers take a day from its latest complete load. Storing the
    same readings again therefore changes nothing, a corrected day replaces
    the old one, and a load that fails half-way is never read. Returns the
    days written. The driver sees one row per day.
    """
    spark = weather.sparkSession
    day = F.coalesce(F.substring(F.col("processingTime").cast("string"), 1, 8), F.lit("unknown"))
    rows = weather.withColumn("day", day)
    content = F.sum(F.xxhash64(*weather.columns).cast("decimal(38,0)"))
    digests = rows.groupBy("day").agg(F.concat_ws("_", F.count(F.lit(1)), content).alias("digest")).collect()
    stored = lambda r: _day_folder(spark, store, r["day"])
    changed = [r for r in digests if not (old := stored(r)) or f"digest={r['digest']}" not in workspace.list_dirs(spark, old)]
    if changed:
        load = f"{store}/load={len(workspace.list_dirs(spark, store)) + 1:06d}"
        fresh = spark.createDataFrame(changed, "day string, digest string")
        rows.join(F.broadcast(fresh), "day").repartition("day").write.partitionBy("day", "digest").parquet(load)
    return sorted(r["day"] for r in changed)


def read_weather_day(spark: SparkSession, store: str, day: str) -> DataFrame:
    """The stored readings of ``day`` (yyyy-MM-dd), read from that day's files alone."""
    folder = _day_folder(spark, store, day.replace("-", ""))
    if folder is None:
        return spark.createDataFrame([], feeds.WEATHER_SCHEMA)
    return spark.read.schema(feeds.WEATHER_SCHEMA).parquet(folder).select(*feeds.WEATHER_SCHEMA.names)


def weather_day_files_job(spark: SparkSession, tables: str, day: str = DEFAULT_DAY) -> DataFrame:
    """The whole weather history stored by day, and the readings of ``day`` read back."""
    store = workspace.new_output_dir(spark, "weather_days")
    store_weather_days(feeds.weather_log(spark, tables), store)
    return read_weather_day(spark, store, day)


def weather_clean_job(spark: SparkSession, tables: str) -> DataFrame:
    return weather_clean(feeds.weather_log(spark, tables))


def weather_temperature_series_job(spark: SparkSession, tables: str, day: str = DEFAULT_DAY) -> DataFrame:
    """The temperature chart of ``day``: its points and hourly ticks written for a renderer; the points read back."""
    out = workspace.new_output_dir(spark, f"temperature_chart/{day}")
    points, ticks = temperature_chart(feeds.weather_log(spark, tables), day)
    points.write.mode("errorifexists").parquet(f"{out}/points")
    ticks.write.mode("errorifexists").parquet(f"{out}/ticks")
    return spark.read.parquet(f"{out}/points")


def weather_hour_ticks_job(spark: SparkSession, tables: str, day: str = DEFAULT_DAY) -> DataFrame:
    return weather_hour_ticks(feeds.weather_log(spark, tables), day)


def weather_time_options_job(spark: SparkSession, tables: str, day: str = DEFAULT_DAY) -> DataFrame:
    return weather_time_options(feeds.weather_log(spark, tables), day)


def wind_vectors_job(spark: SparkSession, tables: str) -> DataFrame:
    return wind_vectors(feeds.weather_log(spark, tables))


def wind_speed_scaled_job(spark: SparkSession, tables: str) -> DataFrame:
    return wind_speed_scaled(feeds.weather_log(spark, tables))


def weather_at_time_job(spark: SparkSession, tables: str, t=DEFAULT_MINUTE) -> DataFrame:
    return weather_at_time(feeds.weather_log(spark, tables), t)


def weather_time_extent_job(spark: SparkSession, tables: str) -> DataFrame:
    return weather_time_extent(feeds.weather_log(spark, tables))


def wind_vector_view_job(spark: SparkSession, tables: str, t=DEFAULT_MINUTE, day: str = DEFAULT_DAY) -> DataFrame:
    return wind_vector_view(feeds.weather_log(spark, tables), t, day)


# Reference SQL (DuckDB) of the queries above, with their default parameters.


_DAY = f"DATE '{DEFAULT_DAY}'"
_PICK = "rpad(substr(CAST(processingTime AS VARCHAR), 1, 14), 14, '0'), processingTime, temperature NULLS FIRST, wind_speed NULLS FIRST, wind_angle NULLS FIRST"
_UV = "wind_speed * cos(radians(wind_angle)) AS u, wind_speed * sin(radians(wind_angle)) AS v"

WEATHER_CLEAN_SQL = f"""WITH {_q.WEATHER}
SELECT processingTime, time, temperature, wind_speed, wind_angle FROM readings"""

WEATHER_DAY_FILES_SQL = f"""
SELECT * FROM weather_log WHERE starts_with(CAST(processingTime AS VARCHAR), '{DEFAULT_DAY.replace("-", "")}')"""

WEATHER_TEMPERATURE_SERIES_SQL = f"""WITH {_q.WEATHER}
SELECT time, temperature FROM readings WHERE CAST(time AS DATE) = {_DAY}"""

WEATHER_TIME_OPTIONS_SQL = f"""WITH {_q.WEATHER}
SELECT row_number() OVER (ORDER BY time) - 1 AS position, strftime(time, '%H:%M') AS label, time
FROM readings WHERE CAST(time AS DATE) = {_DAY}"""

WEATHER_HOUR_TICKS_SQL = f"""WITH {_q.WEATHER},
ext AS (SELECT date_trunc('hour', min(time)) AS a, date_trunc('hour', max(time)) AS b
        FROM readings WHERE CAST(time AS DATE) = {_DAY})
SELECT tick, strftime(tick, '%H:%M') AS label
FROM (SELECT unnest(generate_series(a, b + INTERVAL 1 HOUR, INTERVAL 1 HOUR)) AS tick FROM ext WHERE a IS NOT NULL)"""

WIND_VECTORS_SQL = f"""WITH {_q.WEATHER}
SELECT processingTime, time, {_UV}, CAST(52.24 AS DOUBLE) AS latitude, CAST(21.0 AS DOUBLE) AS longitude FROM readings"""

WIND_SPEED_SCALED_SQL = f"""WITH {_q.WEATHER},
rng AS (SELECT CAST(time AS DATE) AS day, min(wind_speed) AS lo, max(wind_speed) AS hi
        FROM readings WHERE time IS NOT NULL GROUP BY 1)
SELECT r.processingTime, r.time, r.wind_speed,
       CASE WHEN g.hi <> g.lo THEN (r.wind_speed - g.lo) / (g.hi - g.lo) END AS scaled
FROM readings r LEFT JOIN rng g ON g.day = CAST(r.time AS DATE)"""

WEATHER_AT_TIME_SQL = f"""WITH {_q.WEATHER}
SELECT processingTime, time, temperature, wind_speed, wind_angle FROM readings
WHERE time = TIMESTAMP '{DEFAULT_MINUTE}' ORDER BY {_PICK} LIMIT 1"""

WEATHER_TIME_EXTENT_SQL = f"""WITH {_q.WEATHER}
SELECT CAST(time AS DATE) AS day, count(*) AS readings, min(time) AS first_time, max(time) AS last_time,
       count(DISTINCT time) AS minutes
FROM readings WHERE time IS NOT NULL GROUP BY 1"""

WIND_VECTOR_VIEW_SQL = f"""WITH {_q.WEATHER},
day_rows AS (SELECT * FROM readings WHERE CAST(time AS DATE) = {_DAY}),
rng AS (SELECT min(wind_speed) AS lo, max(wind_speed) AS hi FROM day_rows),
chosen AS (SELECT * FROM day_rows WHERE time = TIMESTAMP '{DEFAULT_MINUTE}' ORDER BY {_PICK} LIMIT 1)
SELECT time, strftime(time, '%Y-%m-%d %H:%M') AS label, CAST(52.24 AS DOUBLE) AS latitude, CAST(21.0 AS DOUBLE) AS longitude, wind_speed, {_UV},
       CASE WHEN hi <> lo THEN (wind_speed - lo) / (hi - lo) END AS scaled
FROM chosen, rng"""
