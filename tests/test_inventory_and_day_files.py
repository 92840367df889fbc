"""The field inventory against a walk of parsed JSON, and the weather store by day; payloads are made up here."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from conftest import data_root
from transitlake.plans import inventory, weather
from transitlake.sources import feeds


def inventory_by_hand(records) -> dict:
    found = defaultdict(lambda: [0, 0, 0, 0, 0, None, None])

    def walk(members: dict, path: str, at) -> None:
        for name, value in members.items():
            if isinstance(value, dict):
                walk(value, f"{path}{name}.", at)
                continue
            own = found[path + name]
            own[0] += 1
            kind = 1 if value is None else 2 if isinstance(value, str) else 4 if isinstance(value, (bool, list)) else 3
            own[kind] += 1
            own[5], own[6] = min(own[5] or at, at), max(own[6] or at, at)

    seen = set()
    for r in records:
        key = r["topic"], r["partition"], r["offset"]
        try:
            result = json.loads(r["value"].decode())["result"]
        except (AttributeError, KeyError, TypeError, ValueError):
            continue
        if key not in seen and isinstance(result, list):
            seen.add(key)
            for element in result:
                if isinstance(element, dict):
                    walk(element, "", r["timestamp"].replace(tzinfo=None))
    return {name: tuple(own) for name, own in found.items()}


def _found(df) -> dict:
    return {r["field"]: tuple(r)[1:] for r in df.collect()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_inventory_equals_a_walk_of_the_payloads(spark, folder):
    path = os.path.join(data_root(), folder)
    records = pq.read_table(os.path.join(path, "location_feed.parquet")).to_pylist()
    assert _found(inventory.feed_field_inventory_job(spark, path)) == inventory_by_hand(records)


def test_nested_and_repeated_names(spark):
    payloads = [
        '{"result":[{"a":1,"a":"x","b":{"c":null,"d":{},"e":{"f":[1],"é g":true}}},null,"s",[{"h":1}]]}',
        '{"result":[{"b":{"c":1e2}},{"b":7}]}', '{"result":[]}', '{"result":"none"}', "no json", None,
    ]
    rows = [(None, p and bytearray(p.encode()), feeds.LOCATION_TOPIC, 0, i, dt.datetime(2025, 3, 5, 10, i), 0) for i, p in enumerate(payloads)]
    feed = spark.createDataFrame(rows + rows[:1], feeds.FEED_SCHEMA)
    found = inventory.feed_field_inventory(feed)
    assert _found(found) == inventory_by_hand([r.asDict() for r in feed.collect()])
    assert set(_found(found)) == {"a", "b", "b.c", "b.e.f", "b.e.é g"}


def test_weather_days_are_stored_once_and_read_alone(spark, tmp_path):
    store = str(tmp_path / "store")
    row = lambda day, hour, t: (int(f"202503{day:02}{hour:02}0000"), t, 1.0, 90.0, None)
    readings = [row(1, 5, 1.0), row(1, 5, 1.0), row(2, 6, None), row(3, 7, float("nan"))]
    frame = lambda rows: spark.createDataFrame(rows, feeds.WEATHER_SCHEMA)
    assert weather.store_weather_days(frame(readings), store) == ["20250301", "20250302", "20250303"]
    assert weather.store_weather_days(frame(readings[::-1]), store) == []
    day = weather.read_weather_day(spark, store, "2025-03-01")
    assert [tuple(r) for r in day.collect()] == readings[:2]
    assert day.inputFiles() and all("/day=20250301/" in f for f in day.inputFiles())

    corrected = readings[:2] + [row(2, 6, 4.5)]
    assert weather.store_weather_days(frame(corrected), store) == ["20250302"]
    assert [r["temperature"] for r in weather.read_weather_day(spark, store, "2025-03-02").collect()] == [4.5]
    assert not weather.read_weather_day(spark, store, "2025-03-09").collect()

    os.remove(f"{store}/load=000002/_SUCCESS")
    assert [r["temperature"] for r in weather.read_weather_day(spark, store, "2025-03-02").collect()] == [None]
