"""Decoders that turn landed feed records into typed rows.

All decoders are narrow (no shuffle except the removal of redelivered copies,
done on the parsed and pruned payload, never on the raw bytes).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from transitlake.functions.times import parse_report_time
from transitlake.sources import feeds
from transitlake.sources.feeds import distinct_by_record, payload_text

RECORD_COLS = ["topic", "partition", "offset", "timestamp"]
# NaN and Infinity are no JSON numbers, quoted or not.
STRICT_NUMBERS = {"allowNonNumericNumbers": "false"}


def _only_result(text: Column, element: T.DataType) -> Column:
    """``result`` of a text that is exactly one JSON object with elements of the given type, else NULL.

    The parser stops after the first value of a text. Reading the text as an
    array with an end mark behind it shows in the same pass whether anything
    follows that value. The one-element array keeps the parse a single one.
    """
    item = T.StructType([T.StructField("result", T.ArrayType(element)), T.StructField("_end", T.BooleanType())])
    read = F.from_json(F.concat(F.lit("["), text, F.lit(',{"_end":true}]')), T.ArrayType(item), STRICT_NUMBERS)
    complete = lambda r: (F.size(r) == 2) & F.get(r, F.lit(1)).getField("_end")
    return F.get(F.transform(F.array(read), lambda r: F.when(complete(r), F.get(r, F.lit(0)).getField("result"))), F.lit(0))


def location_result(value: Column | str = "value", fields: list[str] | None = None) -> Column:
    """The ``result`` array of a location payload with the given position fields (all by default).

    NULL unless the payload is one complete JSON object whose ``result`` is an
    array. An element that is no object has only NULL fields; it makes the
    typed parse fail as a whole, so such a payload is read element by element.
    """
    text = payload_text(value)
    element = T.StructType([f for f in feeds.POSITION_SCHEMA.fields if fields is None or f.name in fields])
    blank = F.from_json(F.lit("{}"), element)
    one = lambda e: F.when(e.isNotNull(), F.coalesce(F.from_json(e, element, STRICT_NUMBERS), blank))
    return F.coalesce(_only_result(text, element), F.transform(_only_result(text, T.StringType()), one))


def parse_location(records: DataFrame, fields: list[str] | None = None, unique: bool = False) -> DataFrame:
    """One row per record: record columns and ``result`` (NULL unless a JSON array).

    Copies of a record are removed here, on the parsed and pruned payload,
    unless ``unique`` says the caller already holds one row per record (see
    :func:`transitlake.sources.feeds.unique_records`).
    """
    parsed = records.select(*RECORD_COLS, location_result(fields=fields).alias("result"))
    return parsed if unique else distinct_by_record(parsed)


def elements(parsed: DataFrame, keep: list[str], array: str = "result", out: str = "e") -> DataFrame:
    """``keep`` columns, ``pos`` (0-based index) and ``out`` for every element of ``array``.

    A NULL or empty array gives no row. The outer form of ``posexplode``
    followed by a filter on ``pos`` is used on purpose: the inner form makes
    the optimizer add a ``size(array) > 0`` filter below the explode, which
    evaluates ``from_json`` a second time for every record.
    """
    return parsed.select(*keep, F.posexplode_outer(array).alias("pos", out)).where(F.col("pos").isNotNull())


def explode_positions(parsed: DataFrame, fields: list[str] | None = None, keep: list[str] | None = None) -> DataFrame:
    """Elements of parsed location records, ``pos`` = 0-based index; a NULL element is an all-NULL row."""
    names = fields or feeds.POSITION_FIELDS
    keep = keep if keep is not None else ["partition", "offset", "timestamp"]
    return elements(parsed, keep).select(*keep, "pos", *[F.col("e").getField(n).alias(n) for n in names])


def flatten_struct(df: DataFrame, sep: str = ".") -> DataFrame:
    """Every struct column replaced by its leaf fields, named ``parent<sep>child``, at any depth.

    Arrays and maps stay as they are; one projection, no data movement.
    """
    def leaves(col, name: str, dtype):
        if isinstance(dtype, T.StructType):
            out = []
            for f in dtype.fields:
                out += leaves(col.getField(f.name), f"{name}{sep}{f.name}", f.dataType)
            return out
        return [col.alias(name)]

    cols = []
    for f in df.schema.fields:
        cols += leaves(F.col(f"`{f.name}`"), f.name, f.dataType)
    return df.select(*cols)


def with_event_time(df: DataFrame, time_col: str = "Time") -> DataFrame:
    return df.withColumn("event_time", parse_report_time(time_col))


def decode_positions(location_records: DataFrame, fields: list[str] | None = None, unique: bool = False) -> DataFrame:
    """Typed position rows of every location record, with the parsed event time.

    Columns: partition, offset, timestamp, pos, the six position fields,
    event_time (TIMESTAMP_NTZ, NULL when ``Time`` is not ``yyyy-MM-dd HH:mm:ss``).
    ``unique``: the records hold no copies already, so none are removed here.
    """
    parsed = parse_location(location_records, fields, unique)
    rows = explode_positions(parsed, fields)
    return with_event_time(rows) if fields is None or "Time" in fields else rows


def record_sizes(location_records: DataFrame) -> DataFrame:
    """Per distinct record: partition, offset, timestamp and ``records`` = result array size.

    ``records`` is NULL when the value is not JSON with an array ``result``;
    NULL elements count. The parser only counts elements, it builds no fields.
    """
    sized = location_records.select(*RECORD_COLS, F.array_size(location_result(fields=[])).alias("records"))
    return distinct_by_record(sized)


def rejection_reason(value: Column) -> Column:
    """Why a location value yields no positions: 'null', 'not_json', 'no_result_array' or NULL."""
    text = payload_text(value)
    # One value and nothing else: alone in brackets it is 1 element, with another behind it 2.
    values = lambda end: F.json_array_length(F.concat(F.lit("["), text, F.lit(end)))
    is_json = F.coalesce((values("]") == 1) & (values(",0]") == 2), F.lit(False))
    return (
        F.when(value.isNull(), F.lit("null"))
        .when(location_result(value, []).isNotNull(), F.lit(None).cast("string"))
        .when(is_json, F.lit("no_result_array"))
        .otherwise(F.lit("not_json"))
    )


def rejected_envelopes(location_records: DataFrame) -> DataFrame:
    """Records whose payload yields no positions, with the reason."""
    tagged = location_records.select(
        "topic", "partition", "offset", "timestamp", "value", rejection_reason(F.col("value")).alias("reason")
    ).where(F.col("reason").isNotNull())
    return distinct_by_record(tagged).select("partition", "offset", "timestamp", "value", "reason")


def _last_value(pairs: Column, key: str) -> Column:
    """Value of the last pair with ``key`` in an array of key/value structs, NULL if none."""
    return F.try_element_at(F.filter(pairs, lambda p: p.getField("key") == F.lit(key)), F.lit(-1)).getField("value")


def _extra_map(pairs: Column, known: list[str]) -> Column:
    """Map of the pairs whose key is not in ``known``; for a repeated key the last pair wins."""
    known_arr = F.array(*[F.lit(k) for k in known])

    def keep(p, i):
        later_same = F.filter(pairs, lambda q, j: (j > i) & (q.getField("key") == p.getField("key")))
        return (
            p.getField("key").isNotNull()
            & ~F.array_contains(known_arr, p.getField("key"))
            & (F.size(later_same) == 0)
        )

    kept = F.filter(pairs, keep)
    return F.coalesce(F.map_from_entries(kept), F.create_map().cast("map<string,string>"))


def decode_stops(stop_records: DataFrame) -> DataFrame:
    """One wide row per stop entry of every stops record (last pair wins per key)."""
    parsed = stop_records.select(
        *RECORD_COLS, F.from_json(payload_text("value"), feeds.STOPS_PAYLOAD).getField("result").alias("result")
    )
    parsed = distinct_by_record(parsed)
    entries = parsed.select("partition", "offset", "timestamp", F.posexplode("result").alias("pos", "e"))
    pairs = F.col("e").getField("values")
    return entries.select(
        "partition", "offset", "timestamp", "pos",
        *[_last_value(pairs, k).alias(k) for k in feeds.STOP_KEYS],
        _extra_map(F.coalesce(pairs, F.array().cast(T.ArrayType(feeds.KEY_VALUE))), feeds.STOP_KEYS).alias("extra"),
    )


def decode_timetable(timetable_records: DataFrame) -> DataFrame:
    """One row per scheduled departure of every timetable record, tagged with its request keys."""
    parsed = timetable_records.select(
        *RECORD_COLS,
        F.from_json(payload_text("key"), feeds.TIMETABLE_KEY).alias("k"),
        F.from_json(payload_text("value"), feeds.TIMETABLE_PAYLOAD).getField("result").alias("result"),
    )
    parsed = distinct_by_record(parsed)
    deps = parsed.select(
        "partition", "offset", "timestamp",
        F.col("k").getField("busstopId").alias("stop_group"),
        F.col("k").getField("busstopNr").alias("pole"),
        F.col("k").getField("line").alias("line"),
        F.posexplode("result").alias("pos", "d"),
    )
    pairs = F.coalesce(F.col("d"), F.array().cast(T.ArrayType(feeds.KEY_VALUE)))
    return deps.select(
        "partition", "offset", "timestamp", "pos", "stop_group", "pole", "line",
        *[_last_value(pairs, k).alias(k) for k in feeds.DEPARTURE_KEYS],
        _extra_map(pairs, feeds.DEPARTURE_KEYS).alias("extra"),
    )


def flatten_routes(route_records: DataFrame, line: str | None = None) -> DataFrame:
    """One row per (record, line, variant, stop number) of every routes record.

    ``line`` keeps only that line's subtree before it is exploded further.
    """
    parsed = route_records.select(
        *RECORD_COLS, F.from_json(payload_text("value"), feeds.ROUTES_PAYLOAD).getField("result").alias("result")
    )
    parsed = distinct_by_record(parsed)
    lines = parsed.select("partition", "offset", "timestamp", F.explode("result").alias("line_number", "variants"))
    if line is not None:
        lines = lines.where(F.col("line_number") == F.lit(line))
    variants = lines.select(
        "partition", "offset", "timestamp", "line_number", F.explode("variants").alias("line_variant", "stops")
    )
    stops = variants.select(
        "partition", "offset", "timestamp", "line_number", "line_variant",
        F.explode("stops").alias("stop_numer", "s"),
    )
    return stops.select(
        "partition", "offset", "timestamp", "line_number", "line_variant", "stop_numer",
        *[F.col("s").getField(n).alias(n) for n in feeds.ROUTE_STOP_FIELDS],
    )


def route_lines(route_records: DataFrame) -> DataFrame:
    """Lines and variants of routes records, keeping lines without variants (variant NULL, stops 0)."""
    parsed = route_records.select(
        *RECORD_COLS, F.from_json(payload_text("value"), feeds.ROUTES_PAYLOAD).getField("result").alias("result")
    )
    parsed = distinct_by_record(parsed)
    lines = parsed.select("partition", "offset", "timestamp", F.explode("result").alias("line_number", "variants"))
    return lines.select(
        "partition", "offset", "timestamp", "line_number",
        F.explode_outer("variants").alias("line_variant", "stops"),
    ).select(
        "partition", "offset", "timestamp", "line_number", "line_variant",
        F.coalesce(F.size("stops"), F.lit(0)).cast("int").alias("stops"),
    )
