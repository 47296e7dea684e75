"""Session helpers: building a session, shared scratch space and lineage cuts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(app_name: str = "tessera", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are written for.

    UTC session time, adaptive execution with skew handling, and no web UI.
    On a cluster, leave ``master`` unset and let the launcher supply it.
    """
    builder = (SparkSession.builder.appName(app_name)
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by the session for checkpoints.

    Reads the context's checkpoint directory, else ``spark.checkpoint.dir``.
    Raises when neither is set: iterative jobs and job outputs need a folder
    every executor can reach, which only the cluster's settings can name.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return (sc.getCheckpointDir() or configured).rstrip("/")
    raise RuntimeError(
        "no checkpoint directory: set spark.checkpoint.dir (a folder shared by "
        "all executors) before running iterative or writing jobs")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder path under the shared checkpoint root, unique per call."""
    return f"{checkpoint_root(spark)}/tessera/{name}-{uuid.uuid4().hex[:12]}"


def job_folder(spark: SparkSession, job: str) -> str:
    """Where a job keeps its outputs when the caller names no folder: the same path in every run."""
    return f"{checkpoint_root(spark)}/tessera/{job}"


def cut_lineage(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` once as Parquet under the shared checkpoint folder and read it back.

    The returned plan starts at the written files: later stages do not grow
    with the lineage, re-reading never recomputes the input, and a lost
    executor only costs re-reading its share of the stored table. (A reliable
    RDD checkpoint would compute an unpersisted plan twice; one write does not.)
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def spread_small_input(df: DataFrame) -> DataFrame:
    """Spread rows over all cores when a scan yields fewer tasks than there are cores.

    Large inputs already arrive in many splits and are returned unchanged (no
    shuffle); a small file read as one split would otherwise leave every
    later per-row step to a single task.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < parallelism:
        return df.repartition(parallelism)
    return df
