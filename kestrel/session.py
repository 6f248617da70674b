"""Spark session settings and the shared work folder.

Every job in the library is a lazy DataFrame plan.  The settings here are the
ones those plans are written for: UTC timestamps (the tables carry zone-less
UTC times), adaptive execution so that shuffle partition counts and skewed
joins are re-planned at run time, and ANSI mode left on, which is why the code
uses ``try_cast`` / ``try_divide`` wherever input may be dirty.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "kestrel",
                  shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    ``master`` and ``shuffle_partitions`` are applied only when given: under
    ``spark-submit`` on a cluster the master comes from the launcher, and
    the shuffle partition count from the cluster's own settings (adaptive
    execution then coalesces small partitions and splits skewed ones), so
    a reused session keeps them.  Local runs and tests pass both.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder named by the cluster in ``spark.checkpoint.dir``.

    Jobs that must write (models, stream checkpoints, reports) put their
    output below this folder, which on a cluster is a shared file system.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example with SparkContext.setCheckpointDir) before running "
            "jobs that write output")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def output_path(spark: SparkSession, *parts: str) -> str:
    """A fresh folder below the work root for one run of one job."""
    return "/".join([work_root(spark), "kestrel", *parts, uuid.uuid4().hex])


def resumable_path(spark: SparkSession, job: str, source: str) -> str:
    """The folder below the work root that all runs of one job over one source share."""
    return "/".join([work_root(spark), "kestrel", "resumed", job, hashlib.sha256(source.encode()).hexdigest()[:16]])


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably in the checkpoint folder.

    Used where a table is read by many later steps (or by an iterative
    job): the returned DataFrame starts from the written files, so its
    plan is short to analyse and nothing upstream is recomputed after an
    executor loss.  The input is persisted while the checkpoint is written
    so that it is computed once.
    """
    work_root(df.sparkSession)
    kept = keep(df)
    out = kept.checkpoint(eager=True)
    kept.unpersist()
    return out


def keep(df: DataFrame) -> DataFrame:
    """Persist to memory and disk; used around repeated fits on one table."""
    return df.persist(StorageLevel.MEMORY_AND_DISK)
