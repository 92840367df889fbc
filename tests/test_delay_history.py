"""Delays, missed departures and trips of a small network made up for the test.

Line 7 runs A - B - C and back from other poles. Stop B moves on 2 March. One
departure is at 25:10, after midnight of its service day.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest

from transitlake.plans import delay_history, trips
from transitlake.sources import feeds

PLACES = {"A": 52.00, "B": 52.01, "C": 52.02}
MOVED_B = 52.03
OUT, BACK = [("A", "01"), ("B", "01"), ("C", "01")], [("C", "01"), ("B", "02"), ("A", "01")]
WAYS = {"KA-1": OUT, "KB-1": BACK}


def time(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(f"2025-03-{text}")


@pytest.fixture(scope="module")
def catalog(spark):
    records = []
    for day in (1, 2):
        sites = PLACES | ({"B": MOVED_B} if day == 2 else {})
        stops = [{"values": [{"key": k, "value": v} for k, v in
                             {"zespol": group, "slupek": pole, "szer_geo": str(lat), "dlug_geo": "21.0"}.items()]}
                 for group, lat in sites.items() for pole in ("01", "02")]
        variants = {name: {str(i): {"nr_zespolu": g, "nr_przystanku": p} for i, (g, p) in enumerate(way, 1)}
                    for name, way in WAYS.items()}
        for topic, result in ((feeds.STOPS_TOPIC, stops), (feeds.ROUTES_TOPIC, {"7": variants})):
            value = bytearray(json.dumps({"result": result}).encode())
            records.append((None, value, topic, 0, day, dt.datetime(2025, 3, day, 2, tzinfo=dt.timezone.utc), 0))
    return spark.createDataFrame(records, feeds.FEED_SCHEMA)


@pytest.fixture(scope="module")
def timetable(spark):
    way = {"KA-1": ["23:00:00", "23:10:00", "23:20:00"], "KB-1": ["23:30:00", "23:40:00", "25:10:00"]}
    rows = [("2025-03-01", group, pole, "7", "1", None, variant, clock)
            for variant, clocks in way.items() for (group, pole), clock in zip(WAYS[variant], clocks)]
    rows += [rows[0], ("2025-03-01", "A", "01", "7", None, None, "KA-1", "23:00:00"), ("2025-03-01", "A", "01", "7", "1", None, "KA-1", "late")]
    return spark.createDataFrame(rows, "service_day string, stop_group string, pole string, line string, brigade string, direction string, variant string, time string")


@pytest.fixture(scope="module")
def positions(spark):
    """Out with 1 minute delay at A and 3 at C, back without a stop seen at B, at A again at 25:12."""
    at = [("01 23:00:50", "A"), ("01 23:01:00", "A"), ("01 23:05:00", None), ("01 23:11:00", "B"), ("01 23:23:00", "C"),
          ("01 23:31:00", "C"), ("02 00:20:00", None), ("02 01:12:00", "A"), ("02 02:00:00", "old B"), ("02 02:10:00", "B")]
    lat = {None: 52.5, "old B": PLACES["B"], **PLACES}
    rows = [("7", 21.0, "100 ", str(time(t)), MOVED_B if t.startswith("02") and stop == "B" else lat[stop], "1") for t, stop in at]
    return spark.createDataFrame(rows + rows[:3], feeds.POSITION_SCHEMA)


def test_delays_across_midnight_and_a_moved_stop(positions, catalog, timetable):
    delays = delay_history.delay_history(positions, catalog, timetable)
    found = {(r["actual"], r["stop_group"], r["scheduled"], r["delay_s"]) for r in delays.collect()}
    assert found == {
        (time("01 23:00:50"), "A", time("01 23:00:00"), 50.0), (time("01 23:11:00"), "B", time("01 23:10:00"), 60.0),
        (time("01 23:23:00"), "C", time("01 23:20:00"), 180.0), (time("02 01:12:00"), "A", time("02 01:10:00"), 120.0),
    }
    assert {r["service_day"] for r in delays.collect()} == {"2025-03-01"}
    at_stops = delay_history.reports_at_stops(positions, delay_history.network_by_day(catalog)).collect()
    assert {r["event_time"]: r["stop_group"] for r in at_stops if r["event_time"] >= time("02 02:00:00")} == {
        time("02 02:00:00"): None, time("02 02:10:00"): "B",
    }


def test_departures_are_either_served_or_missed(positions, catalog, timetable):
    delays = delay_history.keep_delays(delay_history.delay_history(positions, catalog, timetable))
    missed = delay_history.missed_departures(delays, positions, timetable).collect()
    # 23:00:00 lies before the first report; the departure from C was met by the run that began at 23:23.
    assert {(r["stop_group"], r["pole"], r["scheduled"]) for r in missed} == {
        ("C", "01", time("01 23:30:00")), ("B", "02", time("01 23:40:00")),
    }
    assert dict(delays.dtypes)["service_day"] == "string"


def test_a_day_without_reports_has_no_missed_departures(positions, catalog, timetable):
    none = positions.limit(0)
    delays = delay_history.delay_history(none, catalog, timetable)
    assert not delays.collect() and not delay_history.missed_departures(delays, none, timetable).collect()


def test_trips_with_the_delay_at_both_ends(positions, catalog, timetable):
    found = sorted(trips.trip_log(positions, catalog, timetable, max_silence_s=7200).collect(), key=lambda r: r["started"])
    ends = [(r["variant"], r["direction"], r["from_group"], r["started"], r["to_group"], r["ended"]) for r in found]
    assert ends[:2] == [
        ("KA-1", "C", "A", time("01 23:01:00"), "C", time("01 23:23:00")),
        ("KB-1", "A", "C", time("01 23:31:00"), "A", time("02 01:12:00")),
    ]
    assert [(r["start_delay_s"], r["end_delay_s"], r["gained_s"]) for r in found[:2]] == [(60.0, 180.0, 120.0), (60.0, 120.0, 60.0)]
