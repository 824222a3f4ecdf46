"""Column expressions shared by the operators.

They are built only from Spark's native functions, so every use is compiled
into the surrounding whole-stage code and never leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def given(value) -> bool:
    """A scope argument counts only when it is not None and not the empty string."""
    return value is not None and not (isinstance(value, str) and value == "")


def apply_scope(df: DataFrame, scope: Mapping[str, object] | None = None, **kwargs) -> DataFrame:
    """Filter ``df`` by exact equality on each scope column that is given.

    Arguments that are None or empty are left out of the plan entirely, so
    the remaining predicates reach the Parquet scan as pushed filters.
    """
    merged = dict(scope or {})
    merged.update(kwargs)
    for name, value in merged.items():
        if given(value):
            df = df.filter(F.col(name) == F.lit(value))
    return df


def parse_number(c) -> Column:
    """Trimmed text as a double; anything that is not a finite number becomes null."""
    x = F.trim(_col(c)).try_cast("double")
    return F.when(F.isnan(x) | (F.abs(x) == F.lit(float("inf"))), F.lit(None).cast("double")).otherwise(x)


def round_half_up(c, scale: int = 0) -> Column:
    """Round half away from zero (SQL NUMERIC rounding)."""
    return F.round(_col(c), scale)


def round_half_even(c, scale: int = 0) -> Column:
    """Round half to even (Python and float rounding)."""
    return F.bround(_col(c), scale)


def collapse_spaces(c) -> Column:
    """Trim and collapse every run of white space to one space."""
    return F.trim(F.regexp_replace(_col(c), r"\s+", " "))


def title_case(c) -> Column:
    """Title case as Python's ``str.title``: a letter is upper-cased when it
    follows a non-letter (so ``C'WEALTH`` gives ``C'Wealth`` and ``3GEN``
    gives ``3Gen``), and every other letter is lower-cased.

    The text is split into alternating runs of letters and non-letters and
    each run is passed through ``initcap``.
    """
    runs = F.regexp_extract_all(_col(c), F.lit(r"(\p{L}+|[^\p{L}]+)"), 1)
    return F.when(_col(c).isNull(), F.lit(None).cast("string")).otherwise(
        F.array_join(F.transform(runs, lambda r: F.initcap(r)), "")
    )


def haversine_km(lat1, lng1, lat2, lng2) -> Column:
    """Great-circle distance in km on a sphere of radius 6371 km."""
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dphi = p2 - p1
    dlmb = F.radians(_col(lng2)) - F.radians(_col(lng1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.atan2(F.sqrt(a), F.sqrt(F.lit(1.0) - a))


def interp_median(c) -> Column:
    """Exact median with linear interpolation between the two middle values.

    Spark's ``percentile`` aggregate keeps one counter per distinct value and
    merges partial results, so it is computed map-side before the shuffle.
    """
    return F.percentile(_col(c), F.lit(0.5))
