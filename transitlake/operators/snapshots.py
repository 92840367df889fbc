"""Choice of one record per Kafka partition: the latest valid location snapshot,
and the catalogue record in force at a moment.

The choice runs on record metadata only (key, timestamp, element count), so no
raw payload is shuffled. The chosen set holds at most one row per topic
partition — a bound fixed by the Kafka topic layout, not by data volume — so
it is broadcast back to the feed and only the chosen payloads are decoded.

The latest valid snapshot at a moment is searched backwards from that moment
in growing time windows, so a live query reads the last minutes of the feed
(the time filter reaches the Parquet scan and skips older row groups) and not
its whole history; only partitions without a valid record in a window are
searched further back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

import datetime as _dt

from transitlake.functions.times import FEED_TZ, instant_of_local, to_py_local
from transitlake.sources import decode, feeds

DEFAULT_MIN_RECORDS = 100
# First look-back window of the latest-snapshot search, and its growth factor.
FIRST_LOOKBACK_S = 900
LOOKBACK_GROWTH = 8


def _latest_per_partition(meta: DataFrame) -> DataFrame:
    """Per (topic, partition) the row with the greatest (timestamp, offset)."""
    order = F.struct("timestamp", "offset")
    latest = meta.groupBy("topic", "partition").agg(F.max_by(F.struct(*meta.columns), order).alias("m"))
    return latest.select("m.*")


def _in_window(df: DataFrame, as_of, not_before, tz: str) -> DataFrame:
    if as_of is not None:
        df = df.where(F.col("timestamp") <= instant_of_local(as_of, tz))
    if not_before is not None:
        df = df.where(F.col("timestamp") >= instant_of_local(not_before, tz))
    return df


def latest_valid_records(
    location_records: DataFrame,
    as_of=None,
    min_records: int = DEFAULT_MIN_RECORDS,
    tz: str = FEED_TZ,
) -> DataFrame:
    """Per partition the valid record (>= ``min_records`` elements, NULL elements count)
    with the greatest (timestamp, offset) at or before local time ``as_of``.

    Newer invalid records are skipped, so the previous good snapshot is served.
    Columns: topic, partition, offset, timestamp, records.
    """
    if as_of is None:
        sizes = decode.record_sizes(location_records)
        return _latest_per_partition(sizes.where(F.col("records") >= F.lit(min_records)))
    return _search_back(location_records, as_of, min_records, tz)


def _search_back(location_records: DataFrame, as_of, min_records: int, tz: str) -> DataFrame:
    """Latest valid record per partition at ``as_of``, looking back in growing windows.

    The first action returns, together, every partition's first record time
    (a narrow scan of the record keys and times) and the latest valid record
    of each partition within the first window; later windows size only the
    records of partitions still without a valid one. Every collected result
    holds one row per Kafka partition.
    """
    spark = location_records.sparkSession
    upto = _in_window(location_records, as_of, None, tz)
    local_as_of = to_py_local(as_of)
    lookback = float(FIRST_LOOKBACK_S)
    cols = ["topic", "partition", "first_us", "offset", "ts_us", "records"]

    def latest_in(window: DataFrame) -> DataFrame:
        sizes = decode.record_sizes(window).where(F.col("records") >= F.lit(min_records))
        return _latest_per_partition(sizes).select(
            "topic", "partition", F.lit(None).cast("long").alias("first_us"), "offset",
            F.unix_micros("timestamp").alias("ts_us"), "records",
        )

    first = upto.groupBy("topic", "partition").agg(F.unix_micros(F.min("timestamp")).alias("first_us")).select(
        "topic", "partition", "first_us", F.lit(None).cast("long").alias("offset"),
        F.lit(None).cast("long").alias("ts_us"), F.lit(None).cast("int").alias("records"),
    )
    since = local_as_of - _dt.timedelta(seconds=lookback)
    rows = first.unionByName(latest_in(_in_window(upto, None, since, tz))).select(*cols).collect()
    pending = {(r["topic"], r["partition"]): r["first_us"] for r in rows if r["first_us"] is not None}
    chosen = []
    while True:
        for r in rows:
            if r["offset"] is not None and (r["topic"], r["partition"]) in pending:
                chosen.append((r["topic"], r["partition"], r["offset"], r["ts_us"], r["records"]))
                pending.pop((r["topic"], r["partition"]))
        bound = _epoch_us(since, tz)
        pending = {k: t for k, t in pending.items() if t < bound}
        if not pending:
            break
        lookback *= LOOKBACK_GROWTH
        since = local_as_of - _dt.timedelta(seconds=lookback)
        which = None
        for topic, partition in pending:
            one = (F.col("topic") == F.lit(topic)) & (F.col("partition") == F.lit(partition))
            which = one if which is None else which | one
        rows = latest_in(_in_window(upto, None, since, tz).where(which)).collect()
    found = spark.createDataFrame(chosen, "topic string, partition int, offset bigint, ts_us bigint, records int")
    return found.select("topic", "partition", "offset", F.timestamp_micros("ts_us").alias("timestamp"), "records")


def _epoch_us(value, tz: str) -> int:
    """Microseconds since the epoch of a local wall-clock time in ``tz``."""
    from zoneinfo import ZoneInfo

    instant = to_py_local(value).replace(tzinfo=ZoneInfo(tz))
    return (instant - _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)) // _dt.timedelta(microseconds=1)


def chosen_records(records: DataFrame, chosen: DataFrame) -> DataFrame:
    """Raw records whose (topic, partition, offset) is in ``chosen`` (one row per topic partition)."""
    keys = chosen.select(*feeds.RECORD_KEY)
    return records.join(F.broadcast(keys), feeds.RECORD_KEY, "left_semi")


def latest_valid_positions(
    location_records: DataFrame,
    as_of=None,
    min_records: int = DEFAULT_MIN_RECORDS,
    tz: str = FEED_TZ,
    fields: list[str] | None = None,
) -> DataFrame:
    """Decoded elements of the latest valid snapshot of every partition.

    Columns: partition, offset, timestamp, pos, the position fields, event_time.
    """
    chosen = latest_valid_records(location_records, as_of, min_records, tz)
    return decode.decode_positions(chosen_records(_in_window(location_records, as_of, None, tz), chosen), fields)


def catalog_records_at(
    feed: DataFrame, topic: str, as_of=None, tz: str = FEED_TZ, not_before=None
) -> DataFrame:
    """Raw records of ``topic`` in force at local time ``as_of``: per partition the
    latest record with timestamp at or before it (and not before ``not_before``).
    """
    recs = _in_window(feeds.topic_records(feed, topic), as_of, not_before, tz)
    meta = recs.select(*feeds.RECORD_KEY, "timestamp")
    return chosen_records(recs, _latest_per_partition(meta))
