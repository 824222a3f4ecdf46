"""Versioned table sinks with atomic commits.

A table folder holds immutable versions ``<dest>/v=<id>/`` and a commit
marker ``<dest>/_commits/<id>`` written only after the version's data is
complete. Readers take the newest committed version, so a job stopped
mid-write leaves no visible partial table, and nothing is ever deleted:
replacing a table is committing a newer version. Appends are committed parts
``<dest>/part=<id>/`` that readers union.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _jpath(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def new_version_id() -> str:
    """Sortable, unique id: UTC time to the microsecond plus a random suffix."""
    return time.strftime("%Y%m%dT%H%M%S", time.gmtime()) + f"{int(time.time() * 1e6) % 1_000_000:06d}-{uuid.uuid4().hex[:8]}"


def _commit(spark: SparkSession, dest: str, kind: str, vid: str) -> None:
    fs, marker = _jpath(spark, f"{dest.rstrip('/')}/_commits/{kind}={vid}")
    out = fs.create(marker, False)
    out.close()


def _committed(spark: SparkSession, dest: str, kind: str) -> list[str]:
    fs, folder = _jpath(spark, f"{dest.rstrip('/')}/_commits")
    if not fs.exists(folder):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(folder)]
    return sorted(n.split("=", 1)[1] for n in names if n.startswith(kind + "="))


def _writer(df: DataFrame, fmt: str, partition_by, options, spread: bool = True):
    if partition_by and spread:
        # Range-partition on the partition columns (a row hash breaks ties) so each task writes a few
        # partition folders, and a partition value holding many rows is still split over tasks.
        df = df.repartitionByRange(*[F.col(c) for c in partition_by], F.xxhash64(*[F.col(c) for c in df.columns]))
    w = df.write.mode("errorifexists").format(fmt)
    for k, v in (options or {}).items():
        w = w.option(k, v)
    if partition_by:
        w = w.partitionBy(*partition_by)
    return w


def write_version(df: DataFrame, dest: str, fmt: str = "parquet", partition_by=None, options=None, spread: bool = True) -> str:
    """Write ``df`` as a new version of the table at ``dest`` and commit it; returns the version path.

    Without ``spread`` the rows aren't shuffled by ``partition_by`` first: right for columns of a few values.
    """
    spark = df.sparkSession
    vid = new_version_id()
    path = f"{dest.rstrip('/')}/v={vid}"
    _writer(df, fmt, partition_by, options, spread).save(path)
    _commit(spark, dest, "v", vid)
    return path


def append_part(df: DataFrame, dest: str, fmt: str = "parquet", partition_by=None) -> str:
    """Append ``df`` to the table at ``dest`` as a committed part; returns the part path."""
    spark = df.sparkSession
    vid = new_version_id()
    path = f"{dest.rstrip('/')}/part={vid}"
    _writer(df, fmt, partition_by, None).save(path)
    _commit(spark, dest, "part", vid)
    return path


def current_version(spark: SparkSession, dest: str) -> str | None:
    """Path of the newest committed version of ``dest``, or None."""
    versions = _committed(spark, dest, "v")
    return f"{dest.rstrip('/')}/v={versions[-1]}" if versions else None


def committed_parts(spark: SparkSession, dest: str) -> list[str]:
    return [f"{dest.rstrip('/')}/part={p}" for p in _committed(spark, dest, "part")]


def read_current(spark: SparkSession, dest: str, fmt: str = "parquet", **options) -> DataFrame | None:
    """The newest committed version of ``dest`` unioned with its committed appended parts."""
    paths = []
    base = current_version(spark, dest)
    if base:
        paths.append(base)
    paths += committed_parts(spark, dest)
    if not paths:
        return None
    frames = [spark.read.format(fmt).options(**options).load(p) for p in paths]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
