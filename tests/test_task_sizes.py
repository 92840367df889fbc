"""A longer history is worked on by more tasks, not by larger ones, whatever the session's number of shuffle partitions."""

from __future__ import annotations

import datetime as dt

from transitlake.operators import series
from transitlake.plans import delay_history, history, trips
from transitlake.sources import feeds, workspace

START = dt.datetime(2025, 3, 1, 6)



def test_repeated_reports_are_searched_in_bounded_parts(spark, monkeypatch):
    monkeypatch.setattr(history, "STORED_ROWS_PER_TASK", 100)
    rows = [("7", 21.0, str(v), str(START + dt.timedelta(seconds=10 * i)), 52.0, "1") for v in range(30) for i in range(100)]
    found = history.position_dedup(spark.createDataFrame(rows + rows[:500], feeds.POSITION_SCHEMA))
    assert found.rdd.getNumPartitions() == 35
    assert found.count() == 3000 and found.where("copies = 2").count() == 500


def test_vehicles_are_followed_in_bounded_parts(spark, monkeypatch):
    monkeypatch.setattr(series, "ROWS_PER_TASK", 100)
    # Vehicles made up for the test: ten reports at stop A, ten on the way, ten at stop B.
    stops = ["A"] * 10 + [None] * 10 + ["B"] * 10
    rows = [(str(v), "7", "1", START + dt.timedelta(seconds=10 * i), stop, stop and "01") for v in range(100) for i, stop in enumerate(stops)]
    at_stops = workspace.materialize(spark.createDataFrame(
        rows, "VehicleNumber string, line string, brigade string, event_time timestamp_ntz, stop_group string, pole string"))
    found = delay_history.passages(at_stops)
    assert found.rdd.getNumPartitions() == 30
    assert {(r["stop_group"], r["actual"]) for r in found.collect()} == {("A", START), ("B", START + dt.timedelta(seconds=200))}
    assert found.count() == 200
    visits = trips.stop_visits(at_stops)
    assert visits._jdf.queryExecution().executedPlan().toString().count(", 30), REPARTITION_BY_NUM") == 3
    assert {(r["stop_group"], r["left"] - r["arrived"]) for r in visits.collect()} == {(s, dt.timedelta(seconds=90)) for s in "AB"}
    assert visits.count() == 200
