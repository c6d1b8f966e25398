"""Session helpers: a configured SparkSession and the shared work folder."""

from __future__ import annotations

import hashlib
import os
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "quantrail", **conf: str) -> SparkSession:
    """Return a SparkSession with the settings the jobs are tuned for.

    Adaptive execution re-plans joins and partition counts at run time (it
    turns a small side into a broadcast only after measuring it, and splits
    skewed partitions).  Time is UTC so that dates of timestamps are stable.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    It is the cluster's ``spark.checkpoint.dir`` (or the checkpoint folder
    already set on the SparkContext); the jobs never fall back to a
    machine-local temporary folder, because executors on other hosts could
    not see it.  The SparkContext's checkpoint folder is set from the setting
    when it is not set yet.
    """
    sc = spark.sparkContext
    base = sc.getConf().get(CHECKPOINT_CONF, None)
    if base:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(base)
        return base.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if sc.master.startswith("local"):
        # Single-machine session: every executor thread shares this disk.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError(f"{CHECKPOINT_CONF} is not set; point it at a folder every executor can reach")


def table_path(spark: SparkSession, *parts: str) -> str:
    """Path of a named output table under the work folder."""
    return "/".join([work_dir(spark), "tables", *parts])


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, never reused folder under the work folder for one run."""
    return "/".join([work_dir(spark), "scratch", f"{name}-{os.getpid()}-{uuid.uuid4().hex[:12]}"])


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the work folder and read it back.

    This cuts the lineage like a reliable checkpoint, and the re-read table
    carries its real file size as statistics (a checkpoint keeps the
    estimate of the plan it came from, which compounds over iterations).
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def new_version(spark: SparkSession, *parts: str) -> str:
    """A fresh path for the next version of a named output table.

    Earlier versions stay readable while and after this one is written.
    """
    return table_path(spark, *parts, f"version-{time.strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:8]}")


def root_tag(root: str) -> str:
    """A short stable name for an input folder, to keep its outputs apart."""
    return "src-" + hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:10]


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its (possibly distributed) file system."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))
