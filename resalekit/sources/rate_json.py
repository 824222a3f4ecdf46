"""Interest-rate records from JSON payloads of several wrapper shapes.

Each payload is parsed once into Spark's VARIANT type; the record list is
the payload itself when it is an array, else ``result.records``, else the
first of six wrapper keys holding an array, else the payload when it is a
lone record. Records are typed with ``try_variant_get``; rows whose date or
rate does not parse are dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Wrapper keys tried in order for the record list.
WRAPPER_KEYS = ("records", "items", "data", "value", "elements", "rows")


def _array_at(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "array<variant>")


def _is_object(v: Column) -> Column:
    return F.schema_of_variant(v).startswith("OBJECT")


def unwrap_rate_json(payloads: DataFrame, payload_col: str = "payload") -> DataFrame:
    """Typed daily rates ``end_of_day DATE, comp_sora_3m DOUBLE`` from a column of JSON payload text."""
    v = F.try_parse_json(F.col(payload_col))
    lone = F.when(
        _is_object(F.col("_v"))
        & F.variant_get(F.col("_v"), "$.end_of_day", "variant").isNotNull()
        & F.variant_get(F.col("_v"), "$.comp_sora_3m", "variant").isNotNull(),
        F.array(F.col("_v")),
    )
    records = F.coalesce(
        _array_at(F.col("_v"), "$"),
        F.when(_is_object(F.col("_v")), _array_at(F.col("_v"), "$.result.records")),
        *[F.when(_is_object(F.col("_v")), _array_at(F.col("_v"), f"$.{k}")) for k in WRAPPER_KEYS],
        lone,
    )
    rows = payloads.select(v.alias("_v")).select(F.explode(F.coalesce(records, F.array().cast("array<variant>"))).alias("r"))
    rows = rows.filter(_is_object(F.col("r")))
    day = F.coalesce(
        F.try_to_date(F.try_variant_get("r", "$.end_of_day", "string"), "yyyy-MM-dd"),
        F.try_to_date(F.try_variant_get("r", "$.end_of_day", "string"), "dd MMM yyyy"),
    )
    rate = F.try_variant_get("r", "$.comp_sora_3m", "double")
    typed = rows.select(day.alias("end_of_day"), rate.alias("comp_sora_3m"))
    return typed.filter(F.col("end_of_day").isNotNull() & F.col("comp_sora_3m").isNotNull() & ~F.isnan("comp_sora_3m"))
