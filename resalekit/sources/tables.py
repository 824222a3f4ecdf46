"""Reading the stored tables of a data folder.

Every table is one Parquet dataset ``<folder>/<name>.parquet``. Readers are
lazy: column pruning and filter pushdown happen when the plan runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLES = (
    "resale_raw",
    "resale_prices",
    "towns",
    "amenities",
    "gazetteer",
    "geocode_cache",
    "geocode_failures",
    "rate_lines",
    "users",
    "saved_predictions",
    "feature_view_log",
    "reviews",
    "conversations",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, with_order: bool = False) -> DataFrame:
    """Read one stored table from ``folder``.

    With ``with_order`` an ``input_order`` column (file path, row index in the
    file) is added, for operators whose result depends on the stored row order.
    """
    df = spark.read.parquet(table_path(folder, name))
    if with_order:
        df = df.select("*", F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")).alias("input_order"))
    return df


class Tables:
    """Lazy accessor for the tables of one folder: ``Tables(spark, d).resale_prices``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)
