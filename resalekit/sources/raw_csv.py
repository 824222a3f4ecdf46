"""Scanning raw sale extract CSV files whose headers differ.

Vintage files differ in header spelling, column order and whether they carry ``remaining_lease``.
All files are read in one plan without a header; each file's first record then names its fields.
Values may hold line breaks, so one task reads a whole file, as a stream, and many files are
read at once. A record's number is its distance from the file's first record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RAW_COLUMNS = (
    "month", "town", "flat_type", "block", "street_name", "storey_range", "floor_area_sqm",
    "flat_model", "lease_commence_date", "remaining_lease", "resale_price",
)

# Header spellings that differ from the canonical column names.
HEADER_RENAMES = {
    "floor_area_(sqm)": "floor_area_sqm",
    "lease_commencement_date": "lease_commence_date",
}
#: A file with more columns is an error.
MOST_COLUMNS = 64


def header_name(text: Column) -> Column:
    """Trimmed, lower-cased, spaces as underscores, known variants renamed."""
    name = F.regexp_replace(F.lower(F.trim(text)), r"\s+", "_")
    for variant, canonical in HEADER_RENAMES.items():
        name = F.when(name == variant, canonical).otherwise(name)
    return name


def scan_raw_csv(spark: SparkSession, folder: str, pattern: str = "*.csv") -> DataFrame:
    """Every data record of the CSV files in ``folder``, as text in the canonical columns.

    ``source_file`` is the file's name and ``line_no`` the record's position in it, from 1. Values stay
    as written; empty ones are null, as is ``remaining_lease`` in files without it. Unknown columns
    are left out. A folder without such files is an error.
    """
    fields = [f"c{i}" for i in range(MOST_COLUMNS + 1)]
    reader = spark.read.schema(", ".join(f"{c} STRING" for c in fields)).options(header=False, multiLine=True, quote='"', escape='"')
    records = reader.csv(f"{folder.rstrip('/')}/{pattern}").select(
        F.col("_metadata.file_path").alias("file"), F.monotonically_increasing_id().alias("at"), F.array(*fields).alias("values")
    )
    first = records.groupBy("file").agg(F.min_by("values", "at").alias("header"), F.min("at").alias("first"))
    too_wide = F.raise_error(F.concat(F.col("file"), F.lit(f" has more than {MOST_COLUMNS} columns")))
    known = F.when(F.col("header")[MOST_COLUMNS].isNull(), F.transform("header", header_name)).otherwise(too_wide)
    places = first.select("file", "first", *[F.array_position(known, F.lit(c)).cast("int").alias(c) for c in RAW_COLUMNS])

    def value(column: str) -> Column:  # a column that the header lacks has position 0
        return F.nullif(F.get("values", F.col(column) - 1), F.lit("")).alias(column)

    # A row per file; by its estimates Spark would send the records instead.
    rows = records.join(F.broadcast(places), "file").where(F.col("at") > F.col("first"))
    return rows.select(
        F.url_decode(F.element_at(F.split("file", "/"), -1)).alias("source_file"),
        (F.col("at") - F.col("first")).alias("line_no"), *[value(c) for c in RAW_COLUMNS],
    )
