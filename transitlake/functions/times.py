"""Time parsing and arithmetic that does not depend on the session time zone.

Feeds carry two kinds of time:

* report times inside payloads and the position history: zone-less local
  wall-clock text ``yyyy-MM-dd HH:mm:ss``; these become ``TIMESTAMP_NTZ``;
* Kafka record timestamps: UTC instants (``TIMESTAMP``).

Every conversion between them goes through epoch microseconds and an explicit
feed zone, so a query gives the same answer whatever
``spark.sql.session.timeZone`` the cluster runs with.
"""

from __future__ import annotations

import datetime as _dt
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

# Zone of the wall-clock times the city feeds report.
FEED_TZ = "Europe/Warsaw"

REPORT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
_REPORT_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
_NTZ_EPOCH = "1970-01-01 00:00:00"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_report_time(c) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text to TIMESTAMP_NTZ, NULL when it does not match.

    The shape test rejects ISO ``T`` forms, short fields and blanks; ``try_cast``
    rejects impossible dates. Neither raises under ANSI mode.
    """
    c = _col(c)
    return F.when(c.rlike(_REPORT_TIME_SHAPE), c.try_cast("timestamp_ntz"))


def parse_minute_digits(c) -> Column:
    """First 12 digits of a ``yyyyMMddHHmm…`` number or text as a minute TIMESTAMP_NTZ."""
    s = F.substring(_col(c).cast("string"), 1, 12)
    text = F.concat_ws(
        "",
        F.substring(s, 1, 4), F.lit("-"), F.substring(s, 5, 2), F.lit("-"),
        F.substring(s, 7, 2), F.lit(" "), F.substring(s, 9, 2), F.lit(":"),
        F.substring(s, 11, 2), F.lit(":00"),
    )
    return F.when(s.rlike("^[0-9]{12}$"), text.try_cast("timestamp_ntz"))


def ntz(value: str | _dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal (wall-clock time, no zone)."""
    if isinstance(value, _dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(str(value)).cast("timestamp_ntz")


def to_py_local(value: str | _dt.datetime) -> _dt.datetime:
    if isinstance(value, _dt.datetime):
        return value.replace(tzinfo=None)
    return _dt.datetime.fromisoformat(str(value).strip())


def instant_of_local(value: str | _dt.datetime, tz: str = FEED_TZ) -> Column:
    """The UTC instant (TIMESTAMP literal) of a local wall-clock time in ``tz``.

    Built in Python so the literal folds into the plan and filters on Kafka
    timestamps reach the Parquet scan.
    """
    local = to_py_local(value).replace(tzinfo=ZoneInfo(tz))
    return F.lit(local.astimezone(_dt.timezone.utc))


def utc_wall(ts) -> Column:
    """UTC wall clock of a TIMESTAMP instant, as TIMESTAMP_NTZ."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(ts)), ntz(_NTZ_EPOCH))


def local_wall(ts, tz: str = FEED_TZ) -> Column:
    """Local wall clock in ``tz`` of a TIMESTAMP instant, as TIMESTAMP_NTZ."""
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_wall(ts))


def seconds_between(start, end) -> Column:
    """``end - start`` in seconds as DOUBLE; both TIMESTAMP_NTZ.

    The difference is taken as an interval: ``timestamp_diff`` would cast both
    times through the session zone and lose or add an hour at clock changes.
    """
    return (_col(end) - _col(start)).cast("interval second").cast("decimal(20,6)").cast("double")


def instant_seconds_between(start, end) -> Column:
    """``end - start`` in seconds as DOUBLE; both TIMESTAMP instants."""
    return (F.unix_micros(_col(end)) - F.unix_micros(_col(start))) / F.lit(1_000_000.0)


def day_start(ts) -> Column:
    """Midnight of a TIMESTAMP_NTZ's day."""
    return F.to_date(_col(ts)).cast("timestamp_ntz")


def hour_start(ts) -> Column:
    """A TIMESTAMP_NTZ truncated to the hour (``date_trunc`` would pass through the session zone)."""
    return day_start(ts) + F.make_dt_interval(F.lit(0), F.hour(_col(ts)))


def minute_text(ts) -> Column:
    """A TIMESTAMP_NTZ as ``yyyy-MM-dd HH:mm``."""
    return F.substring(_col(ts).cast("string"), 1, 16)


def add_seconds(ts, seconds) -> Column:
    """``ts`` plus a number of seconds (column or number), keeping the timestamp type."""
    secs = F.lit(float(seconds)) if isinstance(seconds, (int, float)) else _col(seconds).cast("double")
    return F.timestamp_add("MICROSECOND", F.round(secs * F.lit(1_000_000.0)).cast("bigint"), _col(ts))


def report_time_text(value: str | _dt.datetime) -> str:
    """Canonical text of a local time; lexicographic order equals time order."""
    return to_py_local(value).strftime("%Y-%m-%d %H:%M:%S")


def service_day_start(day: str | _dt.date) -> Column:
    return ntz(f"{day} 00:00:00")


def clock_seconds(c) -> Column:
    """``H:MM:SS`` (H may exceed 23 or lack a leading zero) to seconds; NULL if unreadable."""
    c = _col(c)
    parts = F.split(c, ":")
    secs = (
        F.element_at(parts, 1).try_cast("int") * 3600
        + F.element_at(parts, 2).try_cast("int") * 60
        + F.element_at(parts, 3).try_cast("int")
    )
    return F.when(c.rlike(r"^[0-9]{1,3}:[0-5][0-9]:[0-5][0-9]\z"), secs)
