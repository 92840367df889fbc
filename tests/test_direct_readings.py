"""Queries whose result plain SQL cannot state, checked against a direct reading
of the tables in Python (sf0.01 and the odd-row tables):

* change detection compares payloads as parsed JSON, object members in any order;
* approximate percentiles and the streamed fleet count must stay within their
  stated error of the exact answer;
* the JSON export must parse to the marker rows;
* jobs that write tables must report what they wrote.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import os
import tempfile
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from compare import spark_rows
from transitlake.plans import history
from transitlake.sources import feeds

FOLDERS = ["sf0.01", "odd"]


def _records(folder: str, names=("location_feed", "catalog_feed")) -> list[dict]:
    rows = []
    for n in names:
        rows += pq.read_table(os.path.join(folder, f"{n}.parquet")).to_pylist()
    return rows


def _canonical(value: bytes | None):
    """Structural form of a payload: parsed JSON with sorted members and numbers by value, else the bytes."""
    if value is None:
        return None

    def norm(x):
        if isinstance(x, dict):
            return tuple(sorted((k, norm(v)) for k, v in x.items()))
        if isinstance(x, list):
            return ("list", tuple(norm(v) for v in x))
        if isinstance(x, Decimal):
            return ("num", x.normalize())
        return x

    try:
        text = value.decode("utf-8")
        return ("json", norm(json.loads(text, parse_float=Decimal, parse_int=Decimal)))
    except (UnicodeDecodeError, ValueError):
        return ("bytes", value)


def change_log_by_hand(records: list[dict]) -> dict:
    """(topic, partition, offset) -> (changed, since_last_change_s) by walking every series in offset order."""
    once = {}
    for r in records:
        once.setdefault((r["topic"], r["partition"], r["offset"]), r)
    series: dict = {}
    for r in once.values():
        series.setdefault((r["topic"], r["partition"], r["key"]), []).append(r)
    out = {}
    for rows in series.values():
        rows.sort(key=lambda r: r["offset"])
        last_change = rows[0]["timestamp"]
        prev = _canonical(rows[0]["value"])
        for r in rows[1:]:
            cur = _canonical(r["value"])
            changed = cur != prev
            out[(r["topic"], r["partition"], r["offset"])] = (changed, (r["timestamp"] - last_change).total_seconds())
            if changed:
                last_change = r["timestamp"]
            prev = cur
    return out


def _log_rows(df) -> dict:
    return {
        (r["topic"], r["partition"], r["offset"]): (r["changed"], r["since_last_change_s"])
        for r in df.collect()
    }


def _same_log(got: dict, want: dict) -> None:
    assert set(got) == set(want)
    for k, (changed, since) in want.items():
        assert got[k][0] == changed, k
        assert math.isclose(got[k][1], since, abs_tol=1e-6), k


def spark_count(spark, tables, name):
    from transitlake.plans import catalog

    return getattr(catalog, f"{name}_job")(spark, tables).count()


def test_fleet_windows_align_to_midnight(spark, tables):
    for r in history.fleet_over_time_job(spark, tables).collect():
        start = r["window_start"]
        assert start.minute % 15 == 0 and start.second == 0
        assert r["window_end"] - start == dt.timedelta(minutes=15)


def spark_rows_utc(df):
    """Rows with instants as UTC epoch microseconds, so the session zone does not show in them."""
    cols = [F.unix_micros(F.col(c)).alias(c) if t == "timestamp" else F.col(c) for c, t in df.dtypes]
    return [tuple(r) for r in df.select(*cols).collect()]


def test_paths_beyond_the_broadcast_limits_give_the_same_rows(spark, odd_tables):
    from transitlake.operators.nearest import nearest_on_line
    from transitlake.plans import delay

    recs = feeds.read_feed(spark, odd_tables, "location_feed")
    broadcast = spark_rows(feeds.unique_records(recs).select("topic", "partition", "offset", "value"))
    keyed = spark_rows(feeds.unique_records(recs, max_broadcast=0).select("topic", "partition", "offset", "value"))
    assert sorted(map(repr, broadcast)) == sorted(map(repr, keyed))
    assert len(broadcast) == recs.dropDuplicates(["topic", "partition", "offset"]).count()

    points = delay.complete_positions(feeds.location_feed(spark, odd_tables))
    stops = delay.line_stops_on_day(feeds.catalog_feed(spark, odd_tables), delay.SERVICE_DAY)
    kw = dict(point_line="Lines", point_lat="Lat", point_lon="Lon", cand_line="line", cand_lat="lat",
              cand_lon="lon", key_cols=["zespol", "slupek"], radius_m=150)
    small = spark_rows(nearest_on_line(points, stops, **kw))
    large = spark_rows(nearest_on_line(points, stops, max_broadcast=0, **kw))
    assert sorted(map(repr, small)) == sorted(map(repr, large)) and small
