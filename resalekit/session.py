"""Session helpers: recommended settings and shared storage locations."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "resalekit", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    Times are interpreted in UTC; adaptive execution re-plans joins and
    coalesces shuffle partitions at runtime.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``, if any.

    When it is set, it is also registered with the SparkContext so that
    ``DataFrame.checkpoint()`` and MLlib checkpointing can use it.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if path:
        sc = spark.sparkContext
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(path)
    return path or None


def cut_lineage(df, spark: SparkSession):
    """Materialise ``df`` reliably so later stages do not recompute its lineage.

    Uses a reliable checkpoint in the shared checkpoint folder when one is
    configured; otherwise the frame is returned unchanged (its lineage stays
    recomputable from the source tables).
    """
    if checkpoint_dir(spark):
        return df.checkpoint(eager=True)
    return df


def shared_path(spark: SparkSession, name: str) -> str:
    """A folder of that name, the same in every job, under the shared checkpoint or warehouse folder."""
    base = checkpoint_dir(spark) or spark.conf.get("spark.sql.warehouse.dir")
    return f"{base.rstrip('/')}/resalekit/{name}"


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder for job output under the shared checkpoint or warehouse folder."""
    return f"{shared_path(spark, name)}/{uuid.uuid4().hex}"
