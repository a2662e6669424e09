"""Session defaults and the shared working folder.

Jobs that write intermediate tables (the cleaned postings table, model
artefacts, streaming checkpoints) put them under the folder the cluster names
in ``spark.checkpoint.dir``.  When that setting is absent, they go to a folder
inside the session's warehouse, which all executors share as well.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = "local[*]", shuffle_partitions: int | None = 8,
                  app_name: str = "hirescope") -> SparkSession:
    """A session with the settings every job here relies on.

    UTC session time zone (all feed times are UTC), adaptive execution with
    partition coalescing and skew-join splitting, and no web UI.  ``master``
    None keeps the master given by spark-submit; ``shuffle_partitions``
    None keeps the cluster's setting (size it to the data there).
    """
    builder = SparkSession.builder if master is None else SparkSession.builder.master(master)
    builder = (
        builder
        .appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_dir(spark: SparkSession) -> str:
    """Shared folder for tables this library writes.

    This is ``spark.checkpoint.dir`` or the context's checkpoint folder; when
    neither is set, ``_hirescope`` in the warehouse becomes that folder.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    sc = spark.sparkContext
    ctx_dir = sc.getCheckpointDir()
    if ctx_dir:
        return ctx_dir.rstrip("/")
    path = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_hirescope"
    sc.setCheckpointDir(path)
    return path


def sub_dir(spark: SparkSession, *parts: str) -> str:
    """A path below the shared working folder (not created here)."""
    return os.path.join(work_dir(spark), *parts)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop-supported file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def file_list(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """(path, bytes, modification time) of every file at or below ``path``, on any file system."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found, files = [], fs.listFiles(hpath, True)
    while files.hasNext():
        status = files.next()
        found.append((status.getPath().toString(), status.getLen(), status.getModificationTime()))
    return sorted(found)


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in ``path``; none if it doesn't exist."""
    if not path_exists(spark, path):
        return []
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(status.getPath().getName() for status in fs.listStatus(hpath))


def read_text(spark: SparkSession, path: str) -> str | None:
    """The content of a small text file; None if it doesn't exist."""
    if not path_exists(spark, path):
        return None
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    stream = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).open(hpath)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, over an older one if there is one."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    stream = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(hpath, True)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared working folder and read it back.

    Cuts the lineage of an intermediate result that several later steps read,
    so the work behind it runs once and survives the loss of an executor.
    """
    spark = df.sparkSession
    path = sub_dir(spark, "scratch", spark.sparkContext.applicationId, f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return spark.read.parquet(path)
