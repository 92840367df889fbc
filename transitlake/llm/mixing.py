"""A training mix that takes words from each source by target weights.

Every document gets a random but repeatable key, the hash of its id. Within a
source the documents are ordered by key; the mix takes whole passes over the
source and then the first documents in this order up to the exact rest of its
budget. The place of the cut is found with prefix sums over 4,096 equal key
ranges, and over the single documents of the one range that holds it, so no
task sorts a whole source and a source of any size needs no special care. The
result of the search is one row per source, which is joined to the documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from transitlake.llm.store import quoted, stored

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST = 2.0


def n_words(text: Column | str) -> Column:
    """Number of words of a text, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _key() -> Column:
    return F.xxhash64(F.lit("mix"), "doc_id")


def source_targets(sizes: DataFrame, weights=WEIGHTS, share: float = SHARE, most: float = MOST) -> DataFrame:
    """Target words per source from its ``source_size``; one row per source in and out.

    Sources in code-point order, null last, have the weights in turn. Together
    they get ``share`` times all words. No target exceeds ``most`` times its
    source's size; what is cut off there goes to the others by weight. All
    targets below that limit therefore have the same ratio to their weight,
    which is found from running sums over the sources by (limit / weight).
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    everyone = by_limit.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    full = F.coalesce(F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    ratio = (F.sum("source_size").over(everyone) * share - full) / rest
    open_ratio = F.when(F.col("limit") > F.col("weight") * F.col("ratio"), F.col("ratio"))
    return (
        sizes.withColumn("weight", weight)
        .withColumn("limit", F.col("source_size") * most)
        .withColumn("ratio", ratio)
        .withColumn("level", F.first(open_ratio, ignorenulls=True).over(everyone))
        .withColumn("target", F.least("limit", F.coalesce(F.col("weight") * F.col("level"), F.col("limit"))))
        .select("source", "source_size", "target")
    )


def source_cuts(sized: DataFrame, weights=WEIGHTS, share: float = SHARE, most: float = MOST) -> DataFrame:
    """Where the mix stops in each source: one row per source.

    ``sized`` has doc_id, source and size. The result has the source's size and
    target, the number of whole ``passes`` and, for the rest of the budget, the
    key ``cut_key`` at which it ends with ``cut_rest`` words left for the
    ``cut_size`` words of the document there.
    """
    keyed = sized.select("source", "size", _key().alias("key")).withColumn("range", F.shiftright("key", 52))
    ranges = stored(keyed.groupBy("source", "range").agg(F.sum("size").alias("words")), "mix-ranges")
    targets = source_targets(ranges.groupBy("source").agg(F.sum("words").alias("source_size")), weights, share, most)
    budget = F.round("target").cast("long")
    targets = stored(
        targets.withColumn("passes", F.when(F.col("source_size") > 0, F.expr("cast(round(target) as bigint) div source_size")))
        .withColumn("rest", budget - F.col("passes") * F.col("source_size")),
        "mix-targets",
    )

    def holding(parts: DataFrame, order: str) -> DataFrame:
        """The part of each source in which the running sum passes ``rest``, with the ``rest`` left in it."""
        before = F.sum("words").over(Window.partitionBy("source").orderBy(order)) - F.col("words")
        return (
            parts.withColumn("before", before)
            .where("before <= rest and rest < before + words")
            .withColumn("rest", F.col("rest") - F.col("before"))
            .drop("before")
        )

    same = lambda a, b: a["source"].eqNullSafe(b["source"])
    range_ = holding(ranges.join(F.broadcast(targets), same(ranges, targets)).select(ranges["*"], "rest"), "range")
    range_ = stored(range_.select("source", "range", "rest"), "mix-cut-ranges")
    inside = keyed.join(range_, same(keyed, range_) & (keyed["range"] == range_["range"])).select(keyed["*"], "rest")
    inside = inside.groupBy("source", "key").agg(F.sum("size").alias("words"), F.first("rest").alias("rest"))
    cut = holding(inside, "key").select(
        "source", F.col("key").alias("cut_key"), F.col("rest").alias("cut_rest"), F.col("words").alias("cut_size")
    )
    return stored(targets.join(cut, same(targets, cut), "left").drop(cut["source"]).drop("rest"), "mix-cuts")


def mix_sources(docs: DataFrame, cuts: DataFrame) -> DataFrame:
    """``docs`` (doc_id, source, size and any others) with ``source_size``, ``target`` and ``taken``.

    ``taken`` counts the words that the mix takes from the document, repeats
    included. At the cut a document gives only its first words; rows that
    repeat its doc_id share them by size. Documents without words give none.
    """
    cuts = cuts.select(*[F.col(c).alias(f"_{c}") for c in cuts.columns])
    last = (
        F.when(_key() < F.col("_cut_key"), F.col("size"))
        .when(_key() == F.col("_cut_key"), F.expr("size * _cut_rest div _cut_size"))
        .otherwise(0)
    )
    taken = F.coalesce(F.col("_passes") * F.col("size") + last, F.lit(0)).cast("long")
    return docs.join(cuts, F.col("source").eqNullSafe(F.col("_source"))).select(
        *docs.columns, F.col("_source_size").alias("source_size"), F.col("_target").alias("target"), taken.alias("taken")
    )


def mixed_documents(docs: DataFrame, text: str = "text") -> DataFrame:
    """The mix itself: each document as many times as it is taken, with the columns of ``docs``.

    Rows are whole documents: the one at a source's cut is written out if at
    least half of it is taken.
    """
    sized = docs.withColumn("size", n_words(text))
    cuts = source_cuts(stored(sized.select("doc_id", "source", "size"), "mix-sizes"))
    rows = mix_sources(docs.select("doc_id", "source", n_words(text).alias("size"), F.struct(*map(quoted, docs.columns)).alias("_row")), cuts)
    times = F.when(F.col("size") > 0, F.round(F.col("taken") / F.col("size"))).otherwise(0).cast("int")
    return rows.select(F.explode(F.array_repeat("_row", times)).alias("_row")).select("_row.*")


def source_mix_job(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document go into the mix of all ``documents``, with its source's size and target."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    sized = stored(docs.select("doc_id", "source", n_words("text").alias("size")), "mix-sizes")
    return mix_sources(sized, source_cuts(sized)).select("doc_id", "size", "source_size", "target", "taken")
