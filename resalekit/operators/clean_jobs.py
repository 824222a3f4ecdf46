"""Jobs of ``(spark, tables_dir)`` for the cleaning operators over the stored raw extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from resalekit.operators import clean
from resalekit.sources.tables import Tables


def raw_sale_cleaning_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.raw_sale_cleaning(Tables(spark, tables_dir).resale_raw)


def duplicate_sale_removal_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = clean.duplicate_sale_removal(clean.raw_sale_cleaning(Tables(spark, tables_dir).resale_raw))
    return out.select("source_file", "line_no", "month", "block", "street_name", "flat_type", "storey_range",
                      "floor_area_sqm", "resale_price", "flat_model")


def hard_rule_filter_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    deduped = clean.duplicate_sale_removal(clean.raw_sale_cleaning(Tables(spark, tables_dir).resale_raw))
    return clean.hard_rule_filter(deduped).select("source_file", "line_no", "resale_price", "remaining_lease")


def validation_rule_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    deduped = clean.duplicate_sale_removal(clean.raw_sale_cleaning(t.resale_raw))
    return clean.validation_rule_report(deduped, t.towns)


def raw_line_outcomes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.raw_line_outcomes(Tables(spark, tables_dir).resale_raw)
