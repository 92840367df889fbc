"""Edge cases of the decoders and rules, on small frames built here.

All payloads, stop names, vehicles and times below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import math

import pytest
from pyspark.sql import functions as F

from transitlake.functions.text import natural_order_keys
from transitlake.functions.times import clock_seconds, hour_start, minute_text, parse_minute_digits, parse_report_time, seconds_between
from transitlake.operators.nearest import nearest_on_line
from transitlake.operators.percentiles import rank_percentiles
from transitlake.operators.series import previous_in_series
from transitlake.plans import history, weather
from transitlake.sources import decode, feeds

UTC = dt.timezone.utc
BASE = dt.datetime(2025, 3, 5, 11, 0, 0, tzinfo=UTC)  # 12:00 local


def records(spark, payloads, topic=feeds.LOCATION_TOPIC, partition=0, start=None, step_s=10, keys=None):
    """Kafka-shaped records, one per payload (text, bytes or None), offsets 0.., ``step_s`` apart."""
    start = start or BASE
    rows = []
    for i, p in enumerate(payloads):
        value = p.encode("utf-8") if isinstance(p, str) else p
        key = None if keys is None else keys[i].encode("utf-8")
        rows.append((key, value, topic, partition, i, start + dt.timedelta(seconds=step_s * i), 0))
    return spark.createDataFrame(rows, feeds.FEED_SCHEMA)


def snapshot(n, time="2025-03-05 12:00:00", line="190"):
    return json.dumps({"result": [
        {"Lines": line, "Lon": 21.0 + i / 1000, "VehicleNumber": str(1000 + i), "Time": time,
         "Lat": 52.2, "Brigade": str(i % 7)} for i in range(n)]})


# Decoding a location value.

@pytest.mark.parametrize("payload", [
    "<html>error</html>", None, '{"error": "x"}', '{"result": "text"}', '{"result": {"a": 1}}',
    '{"result": []}', '{"result": [{"Lines": "1"}', ""])
def test_payloads_that_yield_no_rows(spark, payload):
    assert decode.decode_positions(records(spark, [payload])).count() == 0


def test_rejection_reasons(spark):
    payloads = [None, "<html>", '{"result": [1', '{"result": "x"}', '{"error": 1}', '{"result": {}}',
                '{"result": []}', '{"result": [null]}']
    got = {r["offset"]: r["reason"] for r in decode.rejected_envelopes(records(spark, payloads)).collect()}
    assert got == {0: "null", 1: "not_json", 2: "not_json", 3: "no_result_array", 4: "no_result_array",
                   5: "no_result_array"}


def test_null_element_gives_an_all_null_row_and_fields_are_lenient(spark):
    payload = ('{"result":[null,{"Lines":"3"},{"Lon":"abc","Lat":"52.1","VehicleNumber":1234,'
               '"Brigade":7,"Bearing":90,"Lines":"N01","Time":"2025-03-05T12:00:00"}]}')
    rows = {r["pos"]: r for r in decode.decode_positions(records(spark, [payload])).collect()}
    assert len(rows) == 3
    assert all(rows[0][c] is None for c in feeds.POSITION_FIELDS)
    assert rows[1]["Lines"] == "3" and rows[1]["Lon"] is None
    r = rows[2]
    assert r["Lon"] is None and r["Lat"] is None  # quoted or non-numeric: NULL, row kept
    assert r["VehicleNumber"] == "1234" and r["Brigade"] == "7"
    assert r["event_time"] is None  # ISO form with T is not the report format


def test_copies_of_a_record_count_once(spark):
    recs = records(spark, [snapshot(3)])
    doubled = recs.unionByName(recs)
    assert decode.decode_positions(doubled).count() == 3
    assert feeds.unique_records(doubled).count() == 1


@pytest.mark.parametrize("text,ok", [
    ("2025-03-05 12:00:00", True), ("2025-03-05T12:00:00", False), ("2025-03-05 12:00", False),
    ("", False), (None, False), ("2025-02-30 12:00:00", False), (" 2025-03-05 12:00:00", False)])
def test_report_time_shapes(spark, text, ok):
    got = spark.createDataFrame([(text,)], "t string").select(parse_report_time("t").alias("e")).first()["e"]
    assert (got is not None) == ok


# Validity and the latest valid snapshot.


# Freshness and staleness.

AGES = [(-5, True, True, False), (30, True, True, False), (31, False, True, False),
        (600, False, False, False), (601, False, False, True)]


# Rank percentiles.

def _pct(spark, values, qs):
    df = spark.createDataFrame([(float(v),) for v in values], "a double")
    return {r["q"]: r["a"] for r in rank_percentiles(df, "a", qs).collect()}


def test_rank_percentile_rule(spark):
    assert _pct(spark, range(100), [10, 25, 50, 99]) == {10: 10.0, 25: 25.0, 50: 50.0, 99: 99.0}
    assert _pct(spark, [7], [10, 50, 99]) == {10: 7.0, 50: 7.0, 99: 7.0}


def test_rank_percentile_index_uses_double_arithmetic(spark):
    # floor(35 / 100 * 2920) is 1021 in double arithmetic (1022 exactly).
    assert math.floor(35 / 100 * 2920) == 1021
    assert _pct(spark, range(2920), [35]) == {35: 1021.0}


def test_rank_percentiles_count_repeated_values(spark):
    assert _pct(spark, [1, 1, 1, 5], [10, 50, 75, 99]) == {10: 1.0, 50: 1.0, 75: 5.0, 99: 5.0}


# Line-name order.

def test_natural_line_order(spark):
    df = spark.createDataFrame([(n,) for n in ["N01", "159", "7", "Z-1", "18", "S1", "", "07"]], "line string")
    got = [r["line"] for r in df.orderBy(*natural_order_keys("line")).collect()]
    assert got == ["07", "7", "18", "159", "", "N01", "S1", "Z-1"]


# Change detection between successive polls.


# Weather.

def test_weather_minutes_vectors_ticks_and_scaling(spark):
    w = spark.createDataFrame(
        [(20250108001012, 1.5, 2.0, 0.0, 10.0), (202501080250, 2.5, 4.0, 90.0, 20.0)],
        "processingTime bigint, temperature double, wind_speed double, wind_angle double, cloud_cover double",
    )
    vec = {r["processingTime"]: r for r in weather.wind_vectors(w).collect()}
    assert vec[20250108001012]["time"] == dt.datetime(2025, 1, 8, 0, 10)
    assert vec[202501080250]["time"] == dt.datetime(2025, 1, 8, 2, 50)
    assert math.isclose(vec[20250108001012]["u"], 2.0) and abs(vec[20250108001012]["v"]) < 1e-12
    assert abs(vec[202501080250]["u"]) < 1e-9 and math.isclose(vec[202501080250]["v"], 4.0)
    ticks = [r["label"] for r in weather.weather_hour_ticks(w, "2025-01-08").orderBy("tick").collect()]
    assert ticks == ["00:00", "01:00", "02:00", "03:00"]
    scaled = sorted(r["scaled"] for r in weather.wind_speed_scaled(w).collect())
    assert scaled == [0.0, 1.0]
    assert "cloud_cover" not in weather.weather_clean(w).columns


def test_equal_speeds_scale_to_null(spark):
    w = spark.createDataFrame([(202501080000, 1.0, 3.0, 0.0, 0.0), (202501080010, 1.0, 3.0, 0.0, 0.0)],
                              "processingTime bigint, temperature double, wind_speed double, wind_angle double, "
                              "cloud_cover double")
    assert {r["scaled"] for r in weather.wind_speed_scaled(w).collect()} == {None}


@pytest.mark.parametrize("digits,minute", [
    ("20250303120005123", dt.datetime(2025, 3, 3, 12, 0)), ("202503031210", dt.datetime(2025, 3, 3, 12, 10)),
    ("2025030312", None)])
def test_minute_of_processing_time(spark, digits, minute):
    got = spark.createDataFrame([(digits,)], "p string").select(parse_minute_digits("p").alias("t")).first()["t"]
    assert got == minute


@pytest.mark.parametrize("text,secs", [("5:07:00", 18420), ("25:10:00", 90600), ("05:07:00", 18420),
                                       ("5:7:00", None), ("x", None)])
def test_timetable_clock(spark, text, secs):
    got = spark.createDataFrame([(text,)], "t string").select(clock_seconds("t").alias("s")).first()["s"]
    assert got == secs


# Round trips: rows -> payload -> decoder -> rows.

def test_round_trip_of_the_three_encodings(spark):
    stops = [{"zespol": "7001", "slupek": "01", "nazwa_zespolu": "Przykład", "szer_geo": "52.1", "dlug_geo": "21.0",
              "heading": "N"},
             {"zespol": "7001", "slupek": "02", "nazwa_zespolu": "Przykład", "szer_geo": "52.2"}]
    stop_payload = json.dumps({"result": [{"values": [{"key": k, "value": v} for k, v in s.items()]} for s in stops]})
    got = sorted(decode.decode_stops(records(spark, [stop_payload], topic="stops")).collect(), key=lambda r: r["pos"])
    for s, r in zip(stops, got):
        for k in feeds.STOP_KEYS:
            assert r[k] == s.get(k)
        assert dict(r["extra"]) == {k: v for k, v in s.items() if k not in feeds.STOP_KEYS}

    routes = {"7": {"KA-01": {"1": {"nr_zespolu": "7001", "nr_przystanku": "01", "odleglosc": 0, "ulica_id": "3",
                                    "typ": "1"},
                              "10": {"nr_zespolu": "7002", "nr_przystanku": "02", "odleglosc": 686}}},
              "8": {}}
    flat = decode.flatten_routes(records(spark, [json.dumps({"result": routes})], topic="routes")).collect()
    assert {(r["line_number"], r["line_variant"], r["stop_numer"], r["odleglosc"]) for r in flat} == {
        ("7", "KA-01", "1", "0"), ("7", "KA-01", "10", "686")}

    deps = [[{"key": "brigade", "value": "1"}, {"key": "time", "value": "5:07:00"}, {"key": "time", "value": "5:08:00"}]]
    key = json.dumps({"busstopId": "7001", "busstopNr": "01", "line": "7"})
    tt = decode.decode_timetable(records(spark, [json.dumps({"result": deps})], topic="timetable", keys=[key])).collect()
    assert [(r["stop_group"], r["pole"], r["line"], r["brigade"], r["time"]) for r in tt] == [
        ("7001", "01", "7", "1", "5:08:00")]


def test_flatten_struct_names_leaves_by_path(spark):
    df = spark.createDataFrame(
        [((1, ("a", 2.5)), [1, 2], 7)],
        "r struct<x:int, inner:struct<name:string, v:double>>, xs array<int>, n int",
    )
    flat = decode.flatten_struct(df)
    assert flat.columns == ["r.x", "r.inner.name", "r.inner.v", "xs", "n"]
    assert tuple(flat.first()) == (1, "a", 2.5, [1, 2], 7)
    assert decode.flatten_struct(df, sep="_").columns[1] == "r_inner_name"


def test_reading_files_by_name_pattern(spark, tmp_path):
    import pyarrow as pa
    import pyarrow.parquet as pq

    for day in ("20250303", "20250304"):
        pq.write_table(pa.table({"processingTime": [int(day + "1200")]}), str(tmp_path / f"weather-{day}.parquet"))
    # Only the files of one day are listed and read.
    got = feeds.read_matching(spark, str(tmp_path), "*-20250303*").collect()
    assert [r["processingTime"] for r in got] == [202503031200]


def test_line_names_of_any_length_sort_by_value(spark):
    names = ["1" + "0" * 64, "9" * 64, "07", "7", "10", "N1", "5\n"]
    rows = spark.createDataFrame([(n,) for n in names], "line string")
    got = [r["line"] for r in rows.orderBy(*natural_order_keys("line")).collect()]
    assert got == ["07", "7", "10", "9" * 64, "1" + "0" * 64, "5\n", "N1"]


def test_only_whole_json_texts_are_decoded(spark):
    """Damaged payloads made up for this test: text behind the JSON value, elements that are no objects, odd numbers."""
    ok = '{"result":[{"Lon":21.5,"Lat":"NaN"}]}'
    payloads = [ok, ok + " junk", ok + "] x", ok + ok, '{"result":[5,null,{"Lon":1}]}', '{"a":1,"a":2}', '{"result":[{"Lon":NaN}]}', ""]
    feed = records(spark, payloads)
    rows = {(r["offset"], r["pos"]): (r["Lon"], r["Lat"]) for r in decode.decode_positions(feed).collect()}
    assert rows == {(0, 0): (21.5, None), (4, 0): (None, None), (4, 1): (None, None), (4, 2): (1.0, None)}
    sizes = {r["offset"]: r["records"] for r in decode.record_sizes(feed).collect()}
    assert sizes == {0: 1, 4: 3} | dict.fromkeys((1, 2, 3, 5, 6, 7))
    reasons = {r["offset"]: r["reason"] for r in decode.rejected_envelopes(feed).collect()}
    assert reasons == {5: "no_result_array"} | dict.fromkeys((1, 2, 3, 6, 7), "not_json")


def test_report_time_with_a_line_break_is_rejected(spark):
    rows = spark.createDataFrame([("2025-03-05 12:00:00\n",), ("2025-03-05 12:00:00",)], "t string")
    assert [r[0] is None for r in rows.select(parse_report_time("t")).collect()] == [True, False]


def test_readings_equal_in_time_are_chosen_by_value(spark):
    rows = [(20250305120000, 3.0, 2.0, 90.0, 1.0), (20250305120000, 1.0, 5.0, 10.0, 1.0)]
    names = "processingTime long, temperature double, wind_speed double, wind_angle double, cloud_cover double"
    for order in (rows, rows[::-1]):
        found = weather.weather_at_time(spark.createDataFrame(order, names), "2025-03-05 12:00:00").first()
        assert found["temperature"] == 1.0


def test_times_do_not_pass_through_the_session_zone(spark):
    """02:30 does not exist in New York on the day its clocks change; report times there are another zone's."""
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = spark.sql("select timestamp_ntz'2025-03-09 02:30:00.5' a, timestamp_ntz'2025-03-09 03:00:00' b").select(
            seconds_between("a", "b").alias("gap"), hour_start("a").cast("string").alias("hour"),
            history.window_start("a", 15).cast("string").alias("window"), minute_text("a").alias("label"),
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert tuple(row) == (1799.5, "2025-03-09 02:00:00", "2025-03-09 02:30:00", "2025-03-09 02:30")


@pytest.mark.parametrize("lat", [0.0, -52.2, 80.0, 89.99])
def test_every_stop_within_the_radius_is_found_at_any_latitude(spark, lat):
    east = math.degrees(149 / 6371000 / math.cos(math.radians(lat)))
    stops = spark.createDataFrame([("1", "s", lat, 21.0)], "line string, stop string, slat double, slon double")
    points = [("1", lat, 21.0 + side * east * i / 20) for i in range(21) for side in (-1, 1)]
    found = nearest_on_line(
        spark.createDataFrame(points, "line string, lat double, lon double"), stops, point_line="line", point_lat="lat",
        point_lon="lon", cand_line="line", cand_lat="slat", cand_lon="slon", key_cols=["stop"], radius_m=150,
    )
    assert found.count() == len(points)


def test_series_scan_exchanges_its_rows_once(spark):
    """Null keys are a series of their own; the carry from earlier buckets joins without another shuffle of the rows."""
    rows = spark.createDataFrame([(k, i) for k in ("a", None) for i in range(9)], "k string, i long")
    found = previous_in_series(rows, ["k"], "i", ["i"], F.floor(F.col("i") / 3))
    assert {(r["k"], r["i"]): r["prev"] and r["prev"]["i"] for r in found.collect()} == {
        (k, i): i - 1 if i else None for k in ("a", None) for i in range(9)
    }
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = previous_in_series(rows, ["k"], "i", ["i"], F.floor(F.col("i") / 3))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    # One for the rows; three for the small table of buckets: by bucket, by series, and back.
    assert plan.count("Exchange hashpartitioning") == 4, plan
