"""Holding the sales store against the raw lines that it was loaded from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from resalekit.operators import clean
from resalekit.plans.refresh import rebuild_rows
from resalekit.sources.tables import Tables

#: The columns outside the sale key that are compared, and by how much numbers may differ.
COMPARED_TEXT = ("town", "flat_model")
COMPARED = ("town", "storey_midpoint", "flat_model", "lease_commence_date", "remaining_lease_months")
TOLERANCE = 0.01


def _differs(name: str) -> Column:
    """Whether any stored sale has another value than the line, from the least and greatest stored value."""
    line, least, most = F.col(f"line.{name}"), F.col(f"least_{name}"), F.col(f"most_{name}")
    apart = (least != line) | (most != line) if name in COMPARED_TEXT else (line - least > TOLERANCE) | (most - line > TOLERANCE)
    return F.when(line.isNull(), F.col(f"held_{name}") > 0).otherwise((F.col(f"held_{name}") < F.col("stored_rows")) | apart)


def sales_store_audit(lines: DataFrame, store: DataFrame) -> DataFrame:
    """One row per sale key on which ``lines`` (cleaned source lines, one per key) and ``store`` disagree.

    They disagree if the line is missing, if the store lacks the sale or holds it more than once, or
    if a stored sale has other values, which ``differs`` names. Both sides meet in one grouping by the
    key, which keeps only extremes and counts, so a sale stored very often costs no more than any other.
    """
    found = F.struct("source_file", "line_no", *COMPARED)
    source = lines.select(*clean.SALE_KEY, found.alias("line"), F.lit(0).alias("stored"))
    stored = store.select(*clean.SALE_KEY, F.lit(1).alias("stored"), *COMPARED)
    grouped = source.unionByName(stored, allowMissingColumns=True).groupBy(*clean.SALE_KEY).agg(
        F.max("line").alias("line"), F.sum("stored").alias("stored_rows"),
        *[f(c).alias(f"{name}_{c}") for c in COMPARED for name, f in (("least", F.min), ("most", F.max), ("held", F.count))],
    )
    names = F.array_compact(F.array(*[F.when(_differs(c), F.lit(c)) for c in COMPARED]))
    both = F.col("line").isNotNull() & (F.col("stored_rows") > 0)
    audited = grouped.withColumn("differs", F.when(both, names).otherwise(F.array().cast("array<string>")))
    return audited.where(F.col("line").isNull() | (F.col("stored_rows") != 1) | (F.size("differs") > 0)).select(
        *clean.SALE_KEY, "line.source_file", "line.line_no", "stored_rows", "differs"
    )


def sales_store_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored sales against the lines that a full rebuild would load."""
    t = Tables(spark, tables_dir)
    return sales_store_audit(rebuild_rows(t.resale_raw).where(F.size("missing") == 0), t.resale_prices)
