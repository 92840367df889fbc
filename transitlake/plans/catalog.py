"""The daily catalogues: stops, routes and timetables.

A catalogue "at a moment" is the union over Kafka partitions of each
partition's latest record of the topic at or before that local time (see
:func:`transitlake.operators.snapshots.catalog_records_at`). Catalogues are
sized by the city network, not by the position volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from transitlake.functions.text import as_double, strict_concat
from transitlake.functions.times import FEED_TZ, add_seconds, clock_seconds, service_day_start
from transitlake.operators.snapshots import catalog_records_at
from transitlake.sources import decode, feeds
from transitlake.plans import sql_fragments as _q

DEFAULT_AS_OF = "2025-03-05 12:00:00"
SERVICE_DAY = "2025-03-05"
RECORD_ORDER = ["timestamp", "partition", "offset"]


# Catalogues in force at a moment.

def route_stops_at(catalog_records: DataFrame, as_of, tz: str = FEED_TZ, lines: list[str] | None = None) -> DataFrame:
    """Flattened route stops of the routes catalogue at ``as_of`` (optionally of ``lines`` only)."""
    recs = catalog_records_at(catalog_records, feeds.ROUTES_TOPIC, as_of, tz)
    flat = decode.flatten_routes(recs)
    if lines is not None:
        flat = flat.where(F.col("line_number").isin(list(lines)))
    return flat


def route_lines_at(catalog_records: DataFrame, as_of, tz: str = FEED_TZ) -> DataFrame:
    return decode.route_lines(catalog_records_at(catalog_records, feeds.ROUTES_TOPIC, as_of, tz))


def stops_at(catalog_records: DataFrame, as_of, tz: str = FEED_TZ) -> DataFrame:
    """Every stop entry of the stops catalogue at ``as_of``."""
    return decode.decode_stops(catalog_records_at(catalog_records, feeds.STOPS_TOPIC, as_of, tz))


def stop_entries_by_key(catalog_records: DataFrame, key: str, value: str, as_of, tz: str = FEED_TZ) -> DataFrame:
    """Stop entries at ``as_of`` whose ``key`` has exactly this ``value``, whether the key has its own column or not."""
    own = F.col(key) if key in feeds.STOP_KEYS else F.col("extra")[F.lit(key)]
    return stops_at(catalog_records, as_of, tz).where(own == F.lit(value))


def last_entry_per_stop(stop_entries: DataFrame) -> DataFrame:
    """One entry per (zespol, slupek): the one appearing last in the latest record holding it."""
    order = F.struct(*RECORD_ORDER, "pos")
    keyed = stop_entries.where(F.col("zespol").isNotNull() & F.col("slupek").isNotNull())
    best = keyed.groupBy("zespol", "slupek").agg(F.max_by(F.struct(*stop_entries.columns), order).alias("e"))
    return best.select("e.*")


def _latest_route_stop(route_stops: DataFrame) -> DataFrame:
    """One row per (line, variant, stop number); across partitions the greater (timestamp, partition) wins."""
    key = ["line_number", "line_variant", "stop_numer"]
    best = route_stops.groupBy(*key).agg(
        F.max_by(F.struct(*route_stops.columns), F.struct("timestamp", "partition", "offset")).alias("r")
    )
    return best.select("r.*")


def route_variants(catalog_records: DataFrame, as_of, tz: str = FEED_TZ) -> DataFrame:
    """Lines of the routes catalogue with their variants and stop counts."""
    rows = route_lines_at(catalog_records, as_of, tz)
    order = F.struct("timestamp", "partition")
    per_variant = rows.groupBy("line_number", "line_variant").agg(F.max_by("stops", order).alias("stops"))
    has_variant = per_variant.groupBy("line_number").agg(F.count("line_variant").alias("n"))
    out = per_variant.join(has_variant, "line_number").where(
        F.col("line_variant").isNotNull() | (F.col("n") == 0)
    )
    return out.select(
        F.col("line_number").alias("line"), F.col("line_variant").alias("variant"), F.col("stops").cast("int")
    )


def route_stop_at_path(catalog_records: DataFrame, line: str, variant: str | None, stop_no: str, as_of,
                       tz: str = FEED_TZ) -> DataFrame:
    """Details of the route stop at line / variant / stop number, at most one row.

    Without a ``variant`` the line's first variant code (by code point) is used.
    """
    flat = route_stops_at(catalog_records, as_of, tz, lines=[line])
    if variant is None:
        first = flat.agg(F.min("line_variant").alias("line_variant"))
        flat = flat.join(first, "line_variant", "left_semi")
    else:
        flat = flat.where(F.col("line_variant") == F.lit(variant))
    flat = flat.where(F.col("stop_numer") == F.lit(stop_no))
    return _latest_route_stop(flat).select(*feeds.ROUTE_STOP_FIELDS)


def variant_prefixes(catalog_records: DataFrame, as_of, tz: str = FEED_TZ) -> DataFrame:
    """Distinct variant kinds (text before the first '-') with the number of (line, variant) pairs."""
    pairs = route_lines_at(catalog_records, as_of, tz).where(F.col("line_variant").isNotNull())
    pairs = pairs.select("line_number", "line_variant").distinct()
    return pairs.groupBy(F.substring_index("line_variant", "-", 1).alias("prefix")).agg(
        F.count(F.lit(1)).alias("variants")
    )


def network_as_of(catalog_records: DataFrame, as_of, tz: str = FEED_TZ) -> DataFrame:
    """Every route stop with the name and position of its stop, from the catalogues at ``as_of``."""
    routes = _latest_route_stop(route_stops_at(catalog_records, as_of, tz))
    stops = last_entry_per_stop(stops_at(catalog_records, as_of, tz)).select(
        "zespol", "slupek", "nazwa_zespolu", "szer_geo", "dlug_geo"
    )
    joined = routes.join(
        stops, (routes["nr_zespolu"] == stops["zespol"]) & (routes["nr_przystanku"] == stops["slupek"]), "left"
    )
    return joined.select(
        "line_number", "line_variant", "stop_numer", "nr_zespolu", "nr_przystanku",
        F.col("nazwa_zespolu").alias("name"),
        as_double("szer_geo").alias("lat"), as_double("dlug_geo").alias("lon"),
    )


# Direction colours of the two main variants of a line.
DIRECTION_COLOURS = {"KA-": "green", "KB-": "red"}
RETURN_SHIFT_DEG = 0.0001


def route_map_markers(catalog_records: DataFrame, line: str, as_of, tz: str = FEED_TZ) -> DataFrame:
    """Stops of both directions of ``line``, coloured by direction; the return direction is shifted north."""
    routes = route_stops_at(catalog_records, as_of, tz, lines=[line])
    colour = F.lit(None).cast("string")
    for prefix, name in reversed(list(DIRECTION_COLOURS.items())):
        colour = F.when(F.col("line_variant").startswith(prefix), F.lit(name)).otherwise(colour)
    routes = _latest_route_stop(routes).withColumn("colour", colour).where(F.col("colour").isNotNull())
    stops = last_entry_per_stop(stops_at(catalog_records, as_of, tz))
    joined = routes.join(
        stops, (routes["nr_zespolu"] == stops["zespol"]) & (routes["nr_przystanku"] == stops["slupek"]), "inner"
    )
    shift = F.when(F.col("colour") == "red", F.lit(RETURN_SHIFT_DEG)).otherwise(F.lit(0.0))
    return joined.select(
        F.col("line_variant").alias("variant"),
        F.col("stop_numer").try_cast("int").alias("stop_no"),
        "colour",
        (as_double("szer_geo") + shift).alias("latitude"),
        as_double("dlug_geo").alias("longitude"),
        strict_concat(F.col("nazwa_zespolu"), " ", F.col("slupek")).alias("label"),
    )


def route_stops_missing(catalog_records: DataFrame, as_of, tz: str = FEED_TZ) -> DataFrame:
    """Route stops whose (stop group, pole) is absent from the stop catalogue at ``as_of``."""
    routes = _latest_route_stop(route_stops_at(catalog_records, as_of, tz))
    stops = stops_at(catalog_records, as_of, tz).select("zespol", "slupek").distinct()
    missing = routes.join(
        stops, (routes["nr_zespolu"] == stops["zespol"]) & (routes["nr_przystanku"] == stops["slupek"]), "left_anti"
    )
    return missing.select("line_number", "line_variant", "stop_numer", "nr_zespolu", "nr_przystanku")


def duplicate_stop_poles(catalog_records: DataFrame) -> DataFrame:
    """Per stops record, (stop group, pole) pairs listed more than once, with entries and distinct positions."""
    entries = decode.decode_stops(feeds.topic_records(catalog_records, feeds.STOPS_TOPIC))
    entries = entries.where(F.col("zespol").isNotNull() & F.col("slupek").isNotNull())
    key = ["partition", "offset", "zespol", "slupek"]
    per_position = entries.groupBy(*key, "szer_geo", "dlug_geo").agg(F.count(F.lit(1)).alias("n"))
    per_pole = per_position.groupBy(*key).agg(
        F.sum("n").cast("long").alias("entries"), F.count(F.lit(1)).alias("positions")
    )
    return per_pole.where(F.col("entries") > 1)


def routes_daily_diff(catalog_records: DataFrame) -> DataFrame:
    """Route stops added, removed or changed from each routes record to the next of its partition."""
    recs = feeds.topic_records(catalog_records, feeds.ROUTES_TOPIC)
    meta = feeds.distinct_by_record(recs.select(*feeds.RECORD_KEY, "timestamp"))
    w = Window.partitionBy("partition").orderBy("timestamp", "offset")
    pairs = meta.select(
        "partition", F.col("offset").alias("later"), F.lag("offset").over(w).alias("earlier")
    ).where(F.col("earlier").isNotNull())

    key = ["line_number", "line_variant", "stop_numer"]
    flat = decode.flatten_routes(recs).select(
        "partition", "offset", *key,
        F.struct("nr_zespolu", "nr_przystanku").alias("v"),
    )
    new = flat.join(pairs, (flat["partition"] == pairs["partition"]) & (flat["offset"] == pairs["later"]), "inner").select(
        flat["partition"], F.col("later"), *key, F.col("v").alias("new_v")
    )
    old = flat.join(pairs, (flat["partition"] == pairs["partition"]) & (flat["offset"] == pairs["earlier"]), "inner").select(
        flat["partition"], F.col("later"), *key, F.col("v").alias("old_v")
    )
    both = new.join(old, ["partition", "later", *key], "full_outer")
    change = (
        F.when(F.col("old_v").isNull(), F.lit("added"))
        .when(F.col("new_v").isNull(), F.lit("removed"))
        .when(~F.col("old_v").eqNullSafe(F.col("new_v")), F.lit("changed"))
    )

    def text(v):
        return strict_concat(F.col(v).getField("nr_zespolu"), "/", F.col(v).getField("nr_przystanku"))

    return both.withColumn("change", change).where(F.col("change").isNotNull()).select(
        "partition", F.col("later").alias("offset"), *key, "change",
        text("old_v").alias("old"), text("new_v").alias("new"),
    )


def departures_at_stop(catalog_records: DataFrame, stop_group: str, service_day: str = SERVICE_DAY) -> DataFrame:
    """Scheduled departures of all lines at one stop group, with the scheduled local time."""
    recs = feeds.topic_records(catalog_records, feeds.TIMETABLE_TOPIC)
    # Only the request key is parsed to choose records; their departures are decoded afterwards.
    asked = F.from_json(feeds.payload_text("key"), feeds.TIMETABLE_KEY).getField("busstopId")
    deps = decode.decode_timetable(recs.where(asked == F.lit(stop_group)))
    key = ["pole", "line", "brigade", "variant", "time"]
    distinct = deps.groupBy(*key).agg(F.max("direction").alias("direction"))
    return distinct.select(
        "pole", "line", "brigade", "variant", "direction", "time",
        add_seconds(service_day_start(service_day), clock_seconds("time")).alias("scheduled"),
    )


# Decoders over all records of a topic.

def decode_stops_job(spark: SparkSession, tables: str) -> DataFrame:
    return decode.decode_stops(feeds.topic_records(feeds.catalog_feed(spark, tables), feeds.STOPS_TOPIC))


def decode_timetable_job(spark: SparkSession, tables: str) -> DataFrame:
    return decode.decode_timetable(feeds.topic_records(feeds.catalog_feed(spark, tables), feeds.TIMETABLE_TOPIC))


def flatten_routes_job(spark: SparkSession, tables: str) -> DataFrame:
    return decode.flatten_routes(feeds.topic_records(feeds.catalog_feed(spark, tables), feeds.ROUTES_TOPIC))


def route_variants_job(spark: SparkSession, tables: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return route_variants(feeds.catalog_feed(spark, tables), as_of)


def route_stop_at_path_job(
    spark: SparkSession, tables: str, line: str = "190", variant: str | None = None, stop_no: str = "2", as_of=DEFAULT_AS_OF
) -> DataFrame:
    return route_stop_at_path(feeds.catalog_feed(spark, tables), line, variant, stop_no, as_of)


def variant_prefixes_job(spark: SparkSession, tables: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return variant_prefixes(feeds.catalog_feed(spark, tables), as_of)


def network_as_of_job(spark: SparkSession, tables: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return network_as_of(feeds.catalog_feed(spark, tables), as_of)


def stop_entries_by_key_job(
    spark: SparkSession, tables: str, key: str = "zespol", value: str = "9000", as_of=DEFAULT_AS_OF
) -> DataFrame:
    return stop_entries_by_key(feeds.catalog_feed(spark, tables), key, value, as_of)


def route_map_markers_job(spark: SparkSession, tables: str, line: str = "190", as_of=DEFAULT_AS_OF) -> DataFrame:
    return route_map_markers(feeds.catalog_feed(spark, tables), line, as_of)


def route_stops_missing_job(spark: SparkSession, tables: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return route_stops_missing(feeds.catalog_feed(spark, tables), as_of)


def duplicate_stop_poles_job(spark: SparkSession, tables: str) -> DataFrame:
    return duplicate_stop_poles(feeds.catalog_feed(spark, tables))


def routes_daily_diff_job(spark: SparkSession, tables: str) -> DataFrame:
    return routes_daily_diff(feeds.catalog_feed(spark, tables))


def departures_at_stop_job(spark: SparkSession, tables: str, stop_group: str = "9000") -> DataFrame:
    return departures_at_stop(feeds.catalog_feed(spark, tables), stop_group)


# Reference SQL (DuckDB) of the queries above, with their default parameters.


_ALL_STOP_RECS = "all_stop_recs AS (SELECT DISTINCT ON (topic, partition, \"offset\") * FROM catalog_feed WHERE topic = 'stops')"
_ALL_ROUTE_RECS = "all_route_recs AS (SELECT DISTINCT ON (topic, partition, \"offset\") * FROM catalog_feed WHERE topic = 'routes')"
_AT = f"""WITH {_q.catalog_at('routes', 'route_recs', DEFAULT_AS_OF)},
{_q.catalog_at('stops', 'stop_recs', DEFAULT_AS_OF)},
{_q.route_rows('route_recs', 'route_rows')},
{_q.stop_entries('stop_recs', 'stop_rows')}"""

FLATTEN_ROUTES_SQL = f"""WITH {_ALL_ROUTE_RECS}, {_q.route_rows('all_route_recs', 'rr')}
SELECT partition, "offset", timestamp, line_number, line_variant, stop_numer,
       nr_zespolu, nr_przystanku, odleglosc, ulica_id, typ FROM rr"""

ROUTE_VARIANTS_SQL = f"""{_AT},
lines AS (
  SELECT partition, timestamp, line, json_extract(decode(value), '$.result."' || line || '"') AS vj
  FROM (SELECT *, unnest(json_keys(json_extract(decode(value), '$.result'))) AS line FROM route_recs)
),
variants AS (
  SELECT l.line, v.variant, CAST(len(json_keys(json_extract(l.vj, '$."' || v.variant || '"'))) AS INTEGER) AS stops,
         l.timestamp, l.partition
  FROM lines l, LATERAL (SELECT unnest(json_keys(l.vj)) AS variant) v
),
best AS (
  SELECT line, variant, stops FROM (
    SELECT *, row_number() OVER (PARTITION BY line, variant ORDER BY timestamp DESC, partition DESC) AS rn FROM variants
  ) WHERE rn = 1
)
SELECT line, variant, stops FROM best
UNION ALL
SELECT DISTINCT line, NULL, 0 FROM lines WHERE line NOT IN (SELECT line FROM best)"""

ROUTE_STOP_AT_PATH_SQL = f"""{_AT}
SELECT nr_zespolu, nr_przystanku, odleglosc, ulica_id, typ FROM (
  SELECT *, row_number() OVER (ORDER BY timestamp DESC, partition DESC) AS rn FROM route_rows
  WHERE line_number = '190' AND stop_numer = '2'
    AND line_variant = (SELECT min(line_variant) FROM route_rows WHERE line_number = '190')
) WHERE rn = 1"""

VARIANT_PREFIXES_SQL = f"""{_AT},
pairs AS (
  SELECT DISTINCT line, variant FROM (
    SELECT line, unnest(json_keys(json_extract(decode(value), '$.result."' || line || '"'))) AS variant
    FROM (SELECT *, unnest(json_keys(json_extract(decode(value), '$.result'))) AS line FROM route_recs)
  )
)
SELECT split_part(variant, '-', 1) AS prefix, count(*) AS variants FROM pairs GROUP BY 1"""

_LAST_STOP = """last_stop AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY zespol, slupek ORDER BY timestamp DESC, partition DESC, "offset" DESC, pos DESC) AS rn
    FROM stop_rows WHERE zespol IS NOT NULL AND slupek IS NOT NULL
  ) WHERE rn = 1
)"""
_ONE_ROUTE_STOP = """one_route AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY line_number, line_variant, stop_numer ORDER BY timestamp DESC, partition DESC, "offset" DESC) AS rn
    FROM route_rows
  ) WHERE rn = 1
)"""

NETWORK_AS_OF_SQL = f"""{_AT}, {_LAST_STOP}, {_ONE_ROUTE_STOP}
SELECT r.line_number, r.line_variant, r.stop_numer, r.nr_zespolu, r.nr_przystanku, s.nazwa_zespolu AS name,
       TRY_CAST(trim(s.szer_geo) AS DOUBLE) AS lat, TRY_CAST(trim(s.dlug_geo) AS DOUBLE) AS lon
FROM one_route r LEFT JOIN last_stop s ON s.zespol = r.nr_zespolu AND s.slupek = r.nr_przystanku"""

ROUTE_MAP_MARKERS_SQL = f"""{_AT}, {_LAST_STOP}, {_ONE_ROUTE_STOP}
SELECT r.line_variant AS variant, TRY_CAST(r.stop_numer AS INTEGER) AS stop_no,
       CASE WHEN starts_with(r.line_variant, 'KA-') THEN 'green' ELSE 'red' END AS colour,
       TRY_CAST(trim(s.szer_geo) AS DOUBLE) + CASE WHEN starts_with(r.line_variant, 'KB-') THEN 0.0001 ELSE 0 END AS latitude,
       TRY_CAST(trim(s.dlug_geo) AS DOUBLE) AS longitude,
       s.nazwa_zespolu || ' ' || s.slupek AS label
FROM one_route r JOIN last_stop s ON s.zespol = r.nr_zespolu AND s.slupek = r.nr_przystanku
WHERE r.line_number = '190' AND (starts_with(r.line_variant, 'KA-') OR starts_with(r.line_variant, 'KB-'))"""

ROUTE_STOPS_MISSING_SQL = f"""{_AT}, {_ONE_ROUTE_STOP}
SELECT line_number, line_variant, stop_numer, nr_zespolu, nr_przystanku FROM one_route r
WHERE NOT EXISTS (SELECT 1 FROM stop_rows s WHERE s.zespol = r.nr_zespolu AND s.slupek = r.nr_przystanku)"""

DUPLICATE_STOP_POLES_SQL = f"""WITH {_ALL_STOP_RECS}, {_q.stop_entries('all_stop_recs', 'se')}
SELECT partition, "offset", zespol, slupek, count(*) AS entries,
       count(DISTINCT coalesce(szer_geo, '<null>') || '|' || coalesce(dlug_geo, '<null>')) AS positions
FROM se WHERE zespol IS NOT NULL AND slupek IS NOT NULL
GROUP BY partition, "offset", zespol, slupek HAVING count(*) > 1"""

ROUTES_DAILY_DIFF_SQL = f"""WITH {_ALL_ROUTE_RECS}, {_q.route_rows('all_route_recs', 'rr')},
pairs AS (
  SELECT partition, "offset" AS later,
         lag("offset") OVER (PARTITION BY partition ORDER BY timestamp, "offset") AS earlier
  FROM all_route_recs
),
new AS (SELECT p.partition, p.later, r.* EXCLUDE (partition, "offset", timestamp)
        FROM pairs p JOIN rr r ON r.partition = p.partition AND r."offset" = p.later WHERE p.earlier IS NOT NULL),
old AS (SELECT p.partition, p.later, r.* EXCLUDE (partition, "offset", timestamp)
        FROM pairs p JOIN rr r ON r.partition = p.partition AND r."offset" = p.earlier WHERE p.earlier IS NOT NULL)
SELECT coalesce(n.partition, o.partition) AS partition, coalesce(n.later, o.later) AS "offset",
       coalesce(n.line_number, o.line_number) AS line_number, coalesce(n.line_variant, o.line_variant) AS line_variant,
       coalesce(n.stop_numer, o.stop_numer) AS stop_numer,
       CASE WHEN o.line_number IS NULL THEN 'added' WHEN n.line_number IS NULL THEN 'removed' ELSE 'changed' END AS change,
       o.nr_zespolu || '/' || o.nr_przystanku AS old, n.nr_zespolu || '/' || n.nr_przystanku AS new
FROM new n FULL OUTER JOIN old o
  ON n.partition = o.partition AND n.later = o.later AND n.line_number = o.line_number
 AND n.line_variant = o.line_variant AND n.stop_numer = o.stop_numer
WHERE o.line_number IS NULL OR n.line_number IS NULL
   OR n.nr_zespolu IS DISTINCT FROM o.nr_zespolu OR n.nr_przystanku IS DISTINCT FROM o.nr_przystanku"""

TIMETABLE_SQL_CTES = """tt AS (
  SELECT partition, "offset", timestamp,
         json_extract_string(decode(key), '$.busstopId') AS stop_group,
         json_extract_string(decode(key), '$.busstopNr') AS pole,
         json_extract_string(decode(key), '$.line') AS line,
         CAST(generate_subscripts(j.result, 1) - 1 AS INTEGER) AS pos, unnest(j.result) AS d
  FROM (SELECT *, try(json_transform(decode(value), '{"result":[[{"key":"VARCHAR","value":"VARCHAR"}]]}')) AS j
        FROM (SELECT DISTINCT ON (topic, partition, "offset") * FROM catalog_feed WHERE topic = 'timetable'))
),
deps AS (
  SELECT partition, "offset", timestamp, pos, stop_group, pole, line,
         list_filter(d, lambda x: x.key = 'brigade')[-1].value AS brigade,
         list_filter(d, lambda x: x.key = 'direction')[-1].value AS direction,
         list_filter(d, lambda x: x.key = 'variant')[-1].value AS variant,
         list_filter(d, lambda x: x.key = 'time')[-1].value AS time,
         map_from_entries(list_transform(list_distinct(list_transform(list_filter(coalesce(d, []), lambda x: x.key IS NOT NULL AND x.key NOT IN ('brigade', 'direction', 'variant', 'time')), lambda x: x.key)), lambda k: {'key': k, 'value': list_filter(d, lambda y: y.key = k)[-1].value})) AS extra
  FROM tt
)"""

DEPARTURES_AT_STOP_SQL = f"""WITH {TIMETABLE_SQL_CTES}
SELECT pole, line, brigade, variant, max(direction) AS direction, time,
       CASE WHEN regexp_full_match(time, '[0-9]{{1,3}}:[0-5][0-9]:[0-5][0-9]') THEN
         TIMESTAMP '{SERVICE_DAY} 00:00:00'
         + to_seconds(CAST(split_part(time, ':', 1) AS INTEGER) * 3600 + CAST(split_part(time, ':', 2) AS INTEGER) * 60
                      + CAST(split_part(time, ':', 3) AS INTEGER)) END AS scheduled
FROM deps WHERE stop_group = '9000'
GROUP BY pole, line, brigade, variant, time"""

DECODE_TIMETABLE_SQL = f"""WITH {TIMETABLE_SQL_CTES}
SELECT partition, "offset", timestamp, pos, stop_group, pole, line, brigade, direction, variant, time, extra FROM deps"""

DECODE_STOPS_SQL = f"""WITH {_ALL_STOP_RECS}, {_q.stop_entries('all_stop_recs', 'se')}
SELECT se.partition, se."offset", se.timestamp, se.pos, zespol, slupek, nazwa_zespolu, szer_geo, dlug_geo,
       map_from_entries(list_transform(list_distinct(list_transform(list_filter(coalesce(e."values", []), lambda x: x.key IS NOT NULL AND x.key NOT IN ('zespol', 'slupek', 'nazwa_zespolu', 'szer_geo', 'dlug_geo')), lambda x: x.key)), lambda k: {{'key': k, 'value': list_filter(e."values", lambda y: y.key = k)[-1].value}})) AS extra
FROM se JOIN se_e USING (partition, "offset", pos)"""

STOP_ENTRIES_BY_KEY_SQL = DECODE_STOPS_SQL.replace(
    _ALL_STOP_RECS, _q.catalog_at("stops", "all_stop_recs", DEFAULT_AS_OF)
) + " WHERE zespol = '9000'"
