"""Intermediate tables of the corpus jobs, kept in the cluster's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.sources.workspace import new_output_dir


BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def in_short_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Hand rows to Python ``rows`` at a time in this session, if it has a larger setting.

    Spark's default of 10,000 rows suits numbers; as many whole texts at once
    take several copies of some 30 MB in the executor and in its Python workers.
    """
    if not 0 < int(spark.conf.get(BATCH_ROWS)) <= rows:
        spark.conf.set(BATCH_ROWS, str(rows))


#: Stands for a missing doc_id where rows are put in order.
NO_ID = 2**63 - 1


def id_or_last() -> Column:
    """``doc_id``, or the largest long where it is null, so that such rows come last."""
    return F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id")


def quoted(name: str) -> str:
    """A column name that may hold dots or blanks, as Spark reads it."""
    return "`" + name.replace("`", "``") + "`"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet in a new shared folder and read back.

    Later steps do not recompute it if an executor is lost, and Spark knows the
    table's size, so it broadcasts a small one by itself and shuffles a large one.
    """
    spark = df.sparkSession
    path = new_output_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
