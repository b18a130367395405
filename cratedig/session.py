"""Spark session settings and shared working folders.

The jobs rely on a UTC session (epoch seconds and calendar days are UTC),
adaptive query execution (skewed keys and partition sizing are re-planned at
run time) and on JSON parsing that keeps the last value of a repeated key.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# Session settings the jobs assume. Shuffle partitions are left to the caller:
# on a cluster they should be sized so one partition fits an executor core.
SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app: str = "cratedig", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def ensure_json_semantics(spark: SparkSession) -> None:
    """Repeated keys in a JSON object keep their last value, as in most JSON readers."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and staged tables."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "No checkpoint folder: set spark.checkpoint.dir to a shared folder "
            "(or call sparkContext.setCheckpointDir) before running this job"
        )
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint root, unique to this run."""
    return f"{checkpoint_root(spark)}/cratedig-{name}-{uuid.uuid4().hex[:12]}"


def stage(df: DataFrame) -> DataFrame:
    """Materialize an intermediate result that several branches of a plan
    read, so it is computed once: a reliable checkpoint in the shared
    checkpoint folder when one is configured (lineage is cut, and a lost
    executor does not recompute it), else a memory-and-disk cache, filled
    before it is returned so every reader sees the same rows."""
    spark = df.sparkSession
    if spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir():
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(checkpoint_root(spark))
        return df.checkpoint(eager=True)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    cached.count()
    return cached
