"""Which fields the records of the location feed really carry.

Payloads are read without a schema, so fields that no decoder knows show up too.
Objects are opened level by level. Each level is one pass over the feed that
counts its fields; the next pass is made only if some field held objects.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.sources import decode, feeds, workspace

_REPEATED_KEYS = "spark.sql.variant.allowDuplicateKeys"


@contextmanager
def _last_of_repeated_keys(spark: SparkSession):
    """JSON parsed by the expressions built here takes the last value of a repeated key instead of failing."""
    before = spark.conf.get(_REPEATED_KEYS)
    spark.conf.set(_REPEATED_KEYS, "true")
    try:
        yield
    finally:
        spark.conf.set(_REPEATED_KEYS, before)


def _members(rows: DataFrame, column: str, name: str) -> DataFrame:
    """One row per member of the JSON objects or arrays in ``column``, its value in ``name`` and its JSON type in ``type``."""
    inner = rows.sparkSession.tvf.variant_explode(F.col(column).outer())
    opened = rows.lateralJoin(inner).withColumnRenamed("value", name).drop("pos")
    return opened.withColumn("type", F.schema_of_variant(name))


def feed_field_inventory(location_records: DataFrame) -> DataFrame:
    """Every field of the vehicle records: how many hold it, as null, text, number or anything else, and when.

    Members of nested objects are named ``parent.child``; empty objects give no
    field and arrays are not opened. A name repeated within an object counts
    with its last value. A member whose own name has a dot is counted together
    with a nested one of the same name.
    """
    spark = location_records.sparkSession
    records = feeds.unique_records(location_records).select(
        "timestamp", feeds.payload_text("value").alias("text"), decode.location_result(fields=[]).alias("result")
    ).where(F.col("result").isNotNull())
    with _last_of_repeated_keys(spark):
        parsed = records.select("timestamp", F.try_parse_json("text").alias("payload"))
    elements = parsed.select("timestamp", F.try_variant_get("payload", "$.result", "variant").alias("elements"))
    is_object = F.col("type").startswith("OBJECT<")
    objects = _members(elements, "elements", "parent").where(is_object)
    level = objects.select("timestamp", "parent", F.lit(None).cast("string").alias("path"))
    of = lambda *types: F.count_if(F.col("kind").isin(*types))
    found = None
    while True:
        members = _members(level, "parent", "member").withColumn("field", F.concat_ws(".", "path", "key"))
        counted = workspace.materialize(
            members.withColumn("kind", F.regexp_extract("type", "^[A-Z]+", 0)).groupBy("field").agg(
                F.count_if(~is_object).alias("elements"), of("VOID").alias("nulls"), of("STRING").alias("texts"),
                of("BIGINT", "DOUBLE", "FLOAT", "DECIMAL").alias("numbers"),
                F.min(F.when(~is_object, F.col("timestamp"))).alias("first_seen"),
                F.max(F.when(~is_object, F.col("timestamp"))).alias("last_seen"), F.count_if(is_object).alias("objects"),
            )
        )
        found = counted if found is None else found.unionByName(counted)
        if counted.where("objects > 0").isEmpty():
            break
        level = members.where(is_object).select("timestamp", F.col("member").alias("parent"), F.col("field").alias("path"))
    total = lambda c: F.sum(c).cast("long").alias(c)
    fields = found.where("elements > 0").groupBy("field").agg(
        *map(total, ("elements", "nulls", "texts", "numbers")),
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"),
    )
    others = F.col("elements") - F.col("nulls") - F.col("texts") - F.col("numbers")
    return fields.select("field", "elements", "nulls", "texts", "numbers", others.alias("others"), "first_seen", "last_seen")


def feed_field_inventory_job(spark: SparkSession, tables: str) -> DataFrame:
    return feed_field_inventory(feeds.location_feed(spark, tables))
