"""Publishing the training set: complete sales from a checked source, split by time, with a manifest.

The preferred source is the published star schema, whose sales carry the amenity distances of
their block. Where that cannot be read, the sales store with its own distances steps in, unless
one source is asked for by name. Every row and the manifest tell which source was read.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from py4j.protocol import Py4JJavaError

from resalekit.operators import features, geo
from resalekit.plans import star_schema
from resalekit.session import scratch_path
from resalekit.sources import sinks
from resalekit.sources.tables import Tables

NAMES = ("town", "flat_type", "flat_model")
REQUIRED = (*NAMES, "year", "month_num", "floor_area_sqm", "storey_midpoint", "lease_commence_date", "remaining_lease", "resale_price", *geo.PROXIMITY_COLUMNS)
SPLITS = ("train", "val", "test")
SOURCES = ("auto", "published", "store")


class WrongRowCount(ValueError):
    """Raised when a written training set lacks rows or has too many."""


def published_sales(spark: SparkSession, star_dir: str, out_dir: str) -> DataFrame:
    """Complete published sales, each with the amenity distances of its block; fails if they can't be read.

    They are joined once and written under ``out_dir``, since each feature reads them again.
    """
    sales = filter_training_rows(star_schema.denormalise(spark, star_dir, of_block=geo.PROXIMITY_COLUMNS))
    return spark.read.parquet(sinks.write_version(sales, f"{out_dir}/published_sales"))


def scan_training_table(published: Callable[[], DataFrame], store: Callable[[], DataFrame], source: str = "auto") -> tuple[str, DataFrame]:
    """The source that was read ('published' or 'store') and its sales.

    'auto' reads what is published and turns to the store only if that fails; a source asked for by
    name is never replaced by the other.
    """
    if source not in SOURCES:
        raise ValueError(f"source must be one of {SOURCES}, got {source!r}")
    if source == "store":
        return "store", store()
    try:
        return "published", published()
    except (OSError, PySparkException, Py4JJavaError):
        if source == "published":
            raise
        return "store", store()


def filter_training_rows(sales: DataFrame) -> DataFrame:
    """Sales from 2015 on with every model input; names are trimmed, and empty ones count as missing."""
    trimmed = sales.withColumns({c: F.nullif(F.trim(c), F.lit("")) for c in NAMES})
    return trimmed.where(F.col("year") >= features.MIN_TRAINING_YEAR).dropna(subset=list(REQUIRED))


def split_training_rows(rows: DataFrame) -> DataFrame:
    """``rows`` with ``split``: the last three distinct months are 'test', the three before 'val', the rest 'train'.

    Prices of 0 or less leave 'train' only. Fails with fewer than seven months.
    """
    named = F.when(F.col("split") == "validation", "val").otherwise(F.col("split"))
    split = features.temporal_split(rows).withColumn("split", named)
    return split.where((F.col("split") != "train") | (F.col("resale_price") > 0))


def write_training_set(rows: DataFrame, source: str, rate_lines: DataFrame, towns: DataFrame, out_dir: str) -> DataFrame:
    """Write each split with its model features, and a manifest; returns the manifest.

    The manifest has for each split its rows and first and last month, the order of the features and
    the source. It is committed last, after the written rows were compared with the expected ones.
    """
    spark = rows.sparkSession
    made = {"split", "txn_id", "town", "flat_type", "flat_model", "month_num", "resale_price", *features.MODEL_FEATURES}
    plain = [c for c in rows.columns if c not in made]
    table = features.training_features(rows.withColumnRenamed("split", "part"), rate_lines, towns, also=("part", *plain))
    path = sinks.write_version(table.drop("split").withColumnRenamed("part", "split"), f"{out_dir}/rows", partition_by=["split"], spread=False)
    month = features.year_month()
    found = rows.groupBy("split").agg(F.count(F.lit(1)).alias("rows"), F.min(month).alias("first_month"), F.max(month).alias("last_month"))
    written = {r["split"]: r["count"] for r in spark.read.parquet(path).groupBy("split").count().collect()}
    manifest = found.collect()
    for row in manifest:
        if written.get(row["split"], 0) != row["rows"]:
            raise WrongRowCount(f"{row['split']}: {written.get(row['split'], 0)} rows written, {row['rows']} expected")
    lines = [(*row, source, json.dumps(features.MODEL_FEATURES), path) for row in manifest]
    fields = "split STRING, rows BIGINT, first_month INT, last_month INT, source STRING, feature_order STRING, path STRING"
    return spark.read.parquet(sinks.write_version(spark.createDataFrame(lines, fields), f"{out_dir}/manifest"))


def training_set_publish_job(spark: SparkSession, tables_dir: str, source: str = "auto", star_dir: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Publish the training set of the stored sales and return its rows.

    Without ``star_dir`` the star schema is published to a new folder first.
    """
    t = Tables(spark, tables_dir)
    out_dir = out_dir or scratch_path(spark, "training-set")

    def published() -> DataFrame:
        folder = star_dir or scratch_path(spark, "star")
        if star_dir is None:
            star_schema.publish_star_schema(t.resale_prices, t.towns, folder)
        return published_sales(spark, folder, out_dir)

    used, sales = scan_training_table(published, lambda: t.resale_prices, source)
    rows = split_training_rows(filter_training_rows(sales))
    manifest = write_training_set(rows, used, t.rate_lines, t.towns, out_dir)
    saved = spark.read.parquet(manifest.first()["path"])
    return saved.select("txn_id", "split", F.lit(used).alias("source"), *NAMES, "resale_price", *geo.PROXIMITY_COLUMNS)
