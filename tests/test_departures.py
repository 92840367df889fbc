"""Forecast of delays, and the files of the published timetable."""

from __future__ import annotations

import csv
import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from transitlake.plans import delay_history, departures, gtfs
from transitlake.sources import feeds

DAY = dt.datetime.fromisoformat(departures.FORECAST_DAY)


@pytest.fixture(scope="module")
def delays(spark, tables):
    return delay_history.delay_history_job(spark, tables)


def test_forecast_is_better_than_one_delay_for_all(spark, tables, delays):
    timetable = feeds.timetable_log(spark, tables)
    forecasts = departures.delay_forecast(delays, timetable).cache()
    error = departures.forecast_error(forecasts, delays).first()
    assert error["departures"] > 1000 and error["forecast_error_s"] <= 0.8 * error["median_error_s"]

    planned = delay_history.planned_departures(timetable).where(F.col("service_day") == departures.FORECAST_DAY)
    key = ["line", "brigade", "stop_group", "pole", "scheduled"]
    assert forecasts.count() == planned.select(*key).distinct().count()
    assert forecasts.where("forecast_s is null or isnan(forecast_s)").isEmpty()


def test_forecast_uses_the_past_alone(spark):
    rows = [("2025-03-03", "1", "7", "1", "A", "01", DAY - dt.timedelta(hours=h), DAY - dt.timedelta(hours=h), late)
            for h, late in ((3, 60.0), (2, 90.0), (1, 120.0), (0, 9000.0))]
    schema = ("service_day string, VehicleNumber string, line string, brigade string, stop_group string, pole string, "
              "actual timestamp_ntz, scheduled timestamp_ntz, delay_s double")
    delays = spark.createDataFrame(rows, schema)
    plan = [(departures.FORECAST_DAY, "A", "01", line, "1", None, None, "8:00:00") for line in ("7", "7", "8")]
    timetable = spark.createDataFrame(plan, "service_day string, stop_group string, pole string, line string, "
                                            "brigade string, direction string, variant string, time string")
    found = {r["line"]: r["forecast_s"] for r in departures.delay_forecast(delays, timetable).collect()}
    assert found == {"7": 90.0, "8": 90.0}
    assert {r["forecast_s"] for r in departures.delay_forecast(delays.limit(0), timetable).collect()} == {None}


def test_published_files_name_the_same_ids(spark, tables):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    stop_times = gtfs.gtfs_export(feeds.catalog_feed(spark, tables), folder=f"{folder}/out")
    files = {}
    for name in ("agency", "calendar_dates", "stops", "routes", "trips", "stop_times"):
        with open(os.path.join(folder, "out", "feed", f"{name}.txt"), encoding="utf-8", newline="") as text:
            files[name] = list(csv.DictReader(text))
    assert len(files["stop_times"]) == stop_times.count() > 0
    for name, column, other in gtfs.REFERENCES:
        assert {r[column] for r in files[name]} <= {r[column] for r in files[other]}
    left_out = spark.read.parquet(f"{folder}/out/left_out").agg(F.coalesce(F.sum("departures"), F.lit(0))).first()[0]
    assert left_out + stop_times.count() == gtfs.trip_departures(feeds.catalog_feed(spark, tables)).count()


def test_a_feed_with_an_unknown_stop_is_refused(spark, tables):
    catalog = feeds.catalog_feed(spark, tables)
    day = gtfs.trip_departures(catalog).withColumn("departure_time", gtfs.clock_text("seconds")).limit(5)
    files = gtfs.feed_files(day, gtfs.placed_stops(catalog).limit(0))
    with pytest.raises(ValueError, match="stop_id"):
        gtfs.write_feed(files, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/feed")
