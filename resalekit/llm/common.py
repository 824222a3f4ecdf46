"""Helpers shared by the corpus operators: stored intermediate tables and raw text access."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The stored table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new folder name under ``spark.checkpoint.dir``, which driver and executors share.

    On a local master without that setting a temporary folder is used; on a cluster
    the setting is required, because executors cannot see the driver's own disk.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if not spark.sparkContext.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
        base = tempfile.mkdtemp(prefix="resalekit-")
        spark.conf.set("spark.checkpoint.dir", base)
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    This cuts the lineage: a lost executor costs the running stage only, and later
    steps neither recompute the frame nor depend on local disks.
    """
    path = shared_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def task_count(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def text_bytes(column: pa.Array) -> list[np.ndarray]:
    """The UTF-8 bytes of each text as views into the column; a null is an empty text."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    missing = column.is_null().to_numpy(zero_copy_only=False)
    return [raw[0:0] if gone else raw[a:b] for a, b, gone in zip(bounds[:-1], bounds[1:], missing)]


def texts_only(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Just the id and the text, under fixed names, whatever else the table holds."""
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))


def in_blocks(rows: DataFrame, size: Column, most: int) -> Iterator[pa.Table]:
    """All ``rows`` in blocks whose ``size`` adds up to about ``most``, one block at a time on the driver."""
    blocks = (rows.agg(F.sum(size)).first()[0] or 0) // most + 1
    block = F.pmod(F.xxhash64(*rows.columns), F.lit(blocks))
    for i in range(blocks):
        yield rows.where(block == i).toArrow()
