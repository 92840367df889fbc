"""Where jobs write the tables they build, and small file-system helpers.

Outputs go under the shared folder the cluster names in ``spark.checkpoint.dir``
(read from the session, never invented here), in a fresh folder per run, so a
job never overwrites or deletes a path it did not create in the same run.
File-system calls go through Hadoop's ``FileSystem`` so they work on HDFS and
object stores as well as local disks.
"""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Only a single-machine session (``local`` master) without the setting gets
    a private temporary folder; a cluster session must name a shared one.
    """
    sc = spark.sparkContext
    base = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = sc.getCheckpointDir()
    if not base and sc.master.startswith("local"):
        base = tempfile.mkdtemp(prefix="transitlake-")
        sc.setCheckpointDir(base)
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder every executor can reach")
    return base.rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored in the shared checkpoint folder; its lineage is cut.

    For plans read by several branches (a scan along a series reads its input
    once per level): without it each branch recomputes the whole upstream
    plan, and a lost executor recomputes it again. Only narrow projections
    are worth storing this way.
    """
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{shared_dir(spark)}/transitlake/checkpoints")
    return df.checkpoint(eager=True)


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A folder for one run's output: ``<shared>/transitlake/<name>/<time>-<id>`` (not yet created)."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_dir(spark)}/transitlake/{name}/{stamp}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` stored as a Parquet table in a new output folder and read back."""
    path = new_output_dir(df.sparkSession, name)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def write_text_table(table: DataFrame, path: str) -> None:
    """``table`` as one comma-separated text file at ``path``, with a header; one task writes it."""
    parts = f"{path}-parts"
    writer = table.repartition(1).write.mode("errorifexists").option("header", True).option("escape", '"')
    writer.csv(parts)
    fs, folder = _fs(table.sparkSession, parts)
    (part,) = [f.getPath() for f in fs.listStatus(folder) if f.getPath().getName().startswith("part-")]
    if not fs.rename(part, _fs(table.sparkSession, path)[1]):
        raise FileExistsError(path)
    fs.delete(folder, True)


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty if it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def file_bytes(spark: SparkSession, path: str, glob: str = "*") -> DataFrame:
    """Number and total bytes of the data files under ``path`` (content is not read)."""
    files = (
        spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", "true").load(path)
    )
    return files.agg(F.count(F.lit(1)).alias("files"), F.coalesce(F.sum("length"), F.lit(0)).cast("long").alias("bytes"))


def committed_attempt(spark: SparkSession, batch_dir: str, marker: str = "_SUCCESS") -> str | None:
    """The first attempt folder ``try=…`` of a batch whose ``marker`` file exists, if any."""
    tries = [t for t in list_dirs(spark, batch_dir) if t.startswith("try=")]
    for t in tries:
        if exists(spark, f"{batch_dir}/{t}/{marker}"):
            return f"{batch_dir}/{t}"
    return None


def committed_batches(spark: SparkSession, root: str, marker: str = "_SUCCESS") -> list[str]:
    """One committed attempt folder per ``batch=…`` folder under ``root``."""
    out = []
    for b in list_dirs(spark, root):
        if b.startswith("batch="):
            done = committed_attempt(spark, f"{root}/{b}", marker)
            if done:
                out.append(done)
    return out
