"""Spark session settings and shared storage locations.

Jobs that cut lineage or stage rewrites write into the shared folder named by
the cluster's ``spark.checkpoint.dir`` setting, so that a lost executor never
takes the only copy of an intermediate result with it.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "matchform",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the settings every job here assumes."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    configure(spark)
    return spark


def configure(spark: SparkSession) -> None:
    """Apply the runtime settings the jobs rely on to an existing session."""
    for key in ("spark.sql.session.timeZone", "spark.sql.sources.partitionOverwriteMode"):
        spark.conf.set(key, DEFAULT_CONF[key])


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for intermediate output: the session's
    ``spark.checkpoint.dir``, else the context's checkpoint folder.

    Where neither is set, a local session gets a folder of its own; on a
    cluster that is an error, since executors do not see each other's disks.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        master = spark.sparkContext.master
        if not re.fullmatch(r"local(\[[^\]]*\])?", master):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="matchform-"))
        path = spark.sparkContext.getCheckpointDir()
    return path.rstrip("/")


def fresh_path(spark: SparkSession, label: str) -> str:
    """A new, unused location under the shared folder for one run's output.

    Its folder is removed when the session's JVM ends."""
    folder = f"{shared_dir(spark)}/matchform/{label}-{uuid.uuid4().hex[:12]}"
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    files.mkdirs(path)
    files.deleteOnExit(path)
    return f"{folder}/data"


def stage_table(df: DataFrame, label: str) -> DataFrame:
    """Write an intermediate that several steps reuse to the shared folder and
    read it back: it is computed once and survives lost executors. The shuffle
    files behind it are freed as soon as it is written."""
    spark = df.sparkSession
    path = fresh_path(spark, label)
    with setting(spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"):
        df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` write to the shared folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{shared_dir(spark)}/matchform/rdd")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there; a storage failure is raised."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


@contextmanager
def setting(spark: SparkSession, key: str, value: str):
    """Within the block, the session setting ``key`` is ``value``."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def dynamic_partition_overwrite(spark: SparkSession):
    """Within the block, overwriting a partitioned table replaces only the
    partitions present in the written rows, whatever the session default."""
    return setting(spark, "spark.sql.sources.partitionOverwriteMode", "dynamic")


def materialize(df):
    """Write a small intermediate that several branches of a job reuse to the
    shared checkpoint folder and read it back, so it is computed once and its
    lineage is cut (a lost executor does not recompute it)."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def spread_for_write(df, partitions: list[str]):
    """Lay rows out for a write partitioned by ``partitions``: the rebalance
    hint lets adaptive execution coalesce small output partitions into few
    files and split a very large one across several writer tasks, so neither
    small files nor one hot partition dominate."""
    return df.hint("rebalance", *partitions)
