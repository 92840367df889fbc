"""Exact copies among documents, found by naming text blocks with integers.

Every text is cut into blocks of fixed size. Blocks are sorted into buckets by
a 64-bit hash and, inside a bucket, by content; a block's name is (bucket,
rank in the bucket). Adjacent names are then paired and named the same way,
again and again, until each document has one name. Because ranks come from the
contents themselves, two texts share a name only if they are identical: a hash
collision gives a second rank, never a wrong copy.

Buckets hold more than one content only after a collision, so the table of
ranks above zero is practically always empty and joins without a shuffle. The
contents are shuffled once, with equal ones combined before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.llm.store import quoted, stored

BLOCK_BYTES = 16_384


def _named(items: DataFrame, bucket: Callable[[Column], Column], step: str) -> DataFrame:
    """``items`` with ``name`` (bucket, rank) in place of ``content``: equal names, equal contents."""
    items = items.withColumn("bucket", bucket(F.col("content")))
    later = (
        items.groupBy("bucket")
        .agg(F.array_sort(F.collect_set("content")).alias("contents"))
        .where(F.size("contents") > 1)
        .select("bucket", F.posexplode("contents").alias("rank", "content"))
        .where("rank > 0")
    )
    ranks = stored(later, f"block-ranks-{step}")
    return items.join(ranks, ["bucket", "content"], "left").select(
        *[c for c in items.columns if c not in ("bucket", "content")],
        F.struct("bucket", F.coalesce("rank", F.lit(0)).alias("rank")).alias("name"),
    )


def text_names(
    docs: DataFrame,
    text: str = "text",
    block_bytes: int = BLOCK_BYTES,
    bucket: Callable[[Column], Column] = F.xxhash64,
) -> DataFrame:
    """One row per document: ``doc_id``, ``row_no``, ``n_bytes``, ``text_sha256`` and ``name``.

    Two rows have equal ``n_bytes`` and ``name`` exactly if their texts are
    identical; a null text counts as empty. ``row_no`` tells rows with the same
    doc_id apart. ``bucket`` maps a content to the bucket it is sorted into.
    """
    raw = F.coalesce(F.col(text), F.lit("")).cast("binary")
    rows = docs.select("doc_id", F.monotonically_increasing_id().alias("row_no"), raw.alias("raw")).withColumn(
        "n_bytes", F.octet_length("raw").cast("long")
    )
    last = F.expr(f"greatest(n_bytes - 1, 0L) div {block_bytes}").cast("int")
    blocks = F.transform(
        F.sequence(F.lit(0), last), lambda i: F.substring(F.col("raw"), i * block_bytes + 1, F.lit(block_bytes))
    )
    keys = ["doc_id", "row_no", "n_bytes", "text_sha256"]
    items = rows.withColumn("text_sha256", F.sha2("raw", 256)).select(*keys, F.posexplode(blocks).alias("pos", "content"))

    def gathered(named: DataFrame) -> DataFrame:
        own = F.array_sort(F.collect_list(F.struct("pos", "name")))
        return named.groupBy(*keys).agg(own.alias("own")).select(*keys, F.col("own.name").alias("names"))

    whole = _named(items, bucket, "0")
    done = whole.where(F.col("n_bytes") <= block_bytes).select(*keys, "name")
    finished = [stored(done, "names-0")]
    open_ = stored(gathered(whole.where(F.col("n_bytes") > block_bytes)), "open-0")
    level = 0
    while not open_.isEmpty():
        level += 1
        pairs = F.transform(
            F.sequence(F.lit(0), F.size("names") - 1, F.lit(2)),
            lambda i: F.struct(F.get("names", i).alias("left"), F.get("names", i + 1).alias("right")),
        )
        named = gathered(_named(open_.select(*keys, F.posexplode(pairs).alias("pos", "content")), bucket, str(level)))
        named = stored(named, f"open-{level}")
        finished.append(named.where(F.size("names") == 1).select(*keys, F.get("names", F.lit(0)).alias("name")))
        open_ = named.where(F.size("names") > 1)
    out = finished[0]
    for part in finished[1:]:
        out = out.unionByName(part)
    return out


def exact_copies(docs: DataFrame, text: str = "text", **options) -> DataFrame:
    """For every document, dropped ones too, the copy that stays.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``. Of identical
    texts the row with the largest doc_id stays; if that doc_id is repeated,
    one of its rows. An empty table gives an empty result.
    """
    names = text_names(docs, text, **options)
    group = ["n_bytes", "name"]
    groups = names.groupBy(*group).agg(
        F.max(F.struct("doc_id", "row_no")).alias("keep"), F.count(F.lit(1)).alias("group_size")
    )
    return names.join(groups, group).select(
        "doc_id",
        F.col("keep.doc_id").alias("keep_id"),
        "group_size",
        (F.col("keep.row_no") == F.col("row_no")).alias("kept"),
        "text_sha256",
    )


def without_copies(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with one row of every group of identical texts, the one with the largest doc_id; all columns stay."""
    key = lambda sha: F.struct(F.col("doc_id").alias("id"), sha.alias("sha"))
    kept = exact_copies(docs, text).where("kept").select(key(F.col("text_sha256")).alias("key"))
    whole = F.struct(*map(quoted, docs.columns)).alias("row")
    rows = docs.select(whole, key(F.sha2(F.coalesce(F.col(text), F.lit("")), 256)).alias("key"))
    return rows.join(kept, "key", "left_semi").dropDuplicates(["key"]).select("row.*")


def exact_dedup_job(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of identical documents in the whole ``documents`` table, with the copy that stays."""
    return exact_copies(spark.read.parquet(f"{tables}/documents.parquet"))
