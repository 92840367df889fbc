"""Common table expressions of the DuckDB reference SQL.

The reference SQL states, in plain SQL over the feed tables registered as
views (``location_feed``, ``catalog_feed``, ``position_log``,
``weather_log``), what a query returns; tests run it in DuckDB and compare with the Spark result; the SQL does not
depend on DuckDB's session time zone. Record timestamps
become local time by adding one hour, as the feeds' zone is UTC+1 in the
period the tables cover.
"""

from __future__ import annotations

REPORT_TIME_RE = "[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"


def event_time(col: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({col}, '{REPORT_TIME_RE}') "
        f"THEN try_strptime({col}, '%Y-%m-%d %H:%M:%S') END"
    )


def haversine(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """Great-circle distance in metres on a sphere of radius 6,371,000 m."""
    return (
        f"2 * 6371000 * asin(least(1, sqrt(pow(sin((radians({lat2}) - radians({lat1})) / 2), 2) "
        f"+ cos(radians({lat1})) * cos(radians({lat2})) * pow(sin((radians({lon2}) - radians({lon1})) / 2), 2))))"
    )


def local(col: str) -> str:
    """Local wall clock of a record timestamp."""
    return f"(timezone('UTC', {col}) + INTERVAL 1 HOUR)"


def json_float(e: str, field: str) -> str:
    """A JSON member read as FLOAT only when it is a JSON number (quoted text gives NULL)."""
    return (
        f"CASE WHEN json_type({e}, '$.{field}') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') "
        f"THEN CAST(json_extract_string({e}, '$.{field}') AS FLOAT) END"
    )


# Location records once each; ``records`` is the result array size, NULL unless
# the value is one complete JSON text with an array ``result``.
LOCATION = f"""
loc_records AS (
  SELECT DISTINCT ON (topic, partition, "offset") partition, "offset", timestamp, value,
         try(decode(value)) AS txt
  FROM location_feed WHERE topic = 'transport-location'
),
loc_sized AS (
  SELECT partition, "offset", timestamp, value, txt,
         CASE WHEN json_valid(txt) AND json_type(txt, '$.result') = 'ARRAY'
              THEN CAST(json_array_length(txt, '$.result') AS INTEGER) END AS records
  FROM loc_records
),
loc_elems AS (
  SELECT partition, "offset", timestamp, CAST(generate_subscripts(arr, 1) - 1 AS INTEGER) AS pos, unnest(arr) AS e
  FROM (SELECT *, json_extract(txt, '$.result[*]') AS arr FROM loc_sized WHERE records > 0)
),
loc_rows AS (
  SELECT partition, "offset", timestamp, pos,
         json_extract_string(e, '$.Lines') AS Lines, {json_float('e', 'Lon')} AS Lon,
         json_extract_string(e, '$.VehicleNumber') AS VehicleNumber, json_extract_string(e, '$.Time') AS Time,
         {json_float('e', 'Lat')} AS Lat, json_extract_string(e, '$.Brigade') AS Brigade,
         {event_time("json_extract_string(e, '$.Time')")} AS event_time
  FROM loc_elems
)"""


def latest_valid(as_of: str, min_records: int = 100) -> str:
    """Per partition the valid record with the greatest (timestamp, offset) at local ``as_of``."""
    return f"""
latest AS (
  SELECT partition, "offset" FROM (
    SELECT partition, "offset",
           row_number() OVER (PARTITION BY partition ORDER BY timestamp DESC, "offset" DESC) AS rn
    FROM loc_sized
    WHERE records >= {min_records} AND {local('timestamp')} <= TIMESTAMP '{as_of}'
  ) WHERE rn = 1
),
snap AS (
  SELECT r.* FROM loc_rows r JOIN latest l USING (partition, "offset")
)"""


def catalog_at(topic: str, name: str, as_of: str) -> str:
    """Records of ``topic`` in force at ``as_of``: per partition the latest at or before it."""
    return f"""
{name} AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY partition ORDER BY timestamp DESC, "offset" DESC) AS rn
    FROM (SELECT DISTINCT ON (topic, partition, "offset") * FROM catalog_feed WHERE topic = '{topic}')
    WHERE {local('timestamp')} <= TIMESTAMP '{as_of}'
  ) WHERE rn = 1
)"""


STOPS_STRUCT = '{"result":[{"values":[{"key":"VARCHAR","value":"VARCHAR"}]}]}'


def stop_entries(records: str, name: str) -> str:
    """Stop entries (partition, offset, timestamp, pos, the five keys) of stops records; last pair wins."""
    def last(k: str) -> str:
        return f"list_filter(e.\"values\", lambda x: x.key = '{k}')[-1].value"

    return f"""
{name}_e AS (
  SELECT partition, "offset", timestamp,
         CAST(generate_subscripts(j.result, 1) - 1 AS INTEGER) AS pos, unnest(j.result) AS e
  FROM (SELECT partition, "offset", timestamp, try(json_transform(decode(value), '{STOPS_STRUCT}')) AS j FROM {records})
),
{name} AS (
  SELECT partition, "offset", timestamp, pos,
         {last('zespol')} AS zespol, {last('slupek')} AS slupek, {last('nazwa_zespolu')} AS nazwa_zespolu,
         {last('szer_geo')} AS szer_geo, {last('dlug_geo')} AS dlug_geo
  FROM {name}_e
)"""


def route_rows(records: str, name: str) -> str:
    """Flattened route stops of routes records: one row per (record, line, variant, stop number)."""
    return f"""
{name}_l AS (
  SELECT partition, "offset", timestamp, unnest(json_keys(j)) AS line_number, j
  FROM (SELECT partition, "offset", timestamp, json_extract(decode(value), '$.result') AS j FROM {records})
),
{name}_v AS (
  SELECT partition, "offset", timestamp, line_number, unnest(json_keys(vj)) AS line_variant, vj
  FROM (SELECT *, json_extract(j, '$."' || line_number || '"') AS vj FROM {name}_l)
),
{name}_s AS (
  SELECT partition, "offset", timestamp, line_number, line_variant, unnest(json_keys(sj)) AS stop_numer, sj
  FROM (SELECT *, json_extract(vj, '$."' || line_variant || '"') AS sj FROM {name}_v)
),
{name} AS (
  SELECT partition, "offset", timestamp, line_number, line_variant, stop_numer,
         json_extract_string(x, '$.nr_zespolu') AS nr_zespolu, json_extract_string(x, '$.nr_przystanku') AS nr_przystanku,
         json_extract_string(x, '$.odleglosc') AS odleglosc, json_extract_string(x, '$.ulica_id') AS ulica_id,
         json_extract_string(x, '$.typ') AS typ
  FROM (SELECT *, json_extract(sj, '$."' || stop_numer || '"') AS x FROM {name}_s)
)"""


# Position history with event time and trimmed vehicle number.
POSITIONS = f"""
pos_rows AS (
  SELECT *, {event_time('Time')} AS event_time,
         CASE WHEN trim(VehicleNumber) <> '' THEN trim(VehicleNumber) END AS vehicle
  FROM position_log
)"""

# Weather readings with their minute.
WEATHER = """
readings AS (
  SELECT processingTime,
         CASE WHEN regexp_full_match(substr(CAST(processingTime AS VARCHAR), 1, 12), '[0-9]{12}')
              THEN try_strptime(substr(CAST(processingTime AS VARCHAR), 1, 12), '%Y%m%d%H%M') END AS time,
         temperature, wind_speed, wind_angle
  FROM weather_log
)"""
