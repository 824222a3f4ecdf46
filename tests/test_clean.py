"""Cleaning, de-duplication and validation rules."""

import pytest

from resalekit.functions import title_case

RAW_SCHEMA = (
    "source_file string, line_no long, month string, town string, flat_type string, block string, "
    "street_name string, storey_range string, floor_area_sqm string, flat_model string, "
    "lease_commence_date string, remaining_lease string, resale_price string"
)


def raw_row(line_no, **kw):
    """A raw extract line made up for the test; keyword arguments inject dirty values."""
    base = dict(source_file="f1.csv", line_no=line_no, month="2020-03", town="bedok ", flat_type="4 ROOM",
                block="12a", street_name="SAMPLE NTH RD", storey_range="07 TO 09", floor_area_sqm="92",
                flat_model="Model A", lease_commence_date="1985", remaining_lease="64 years 02 months",
                resale_price="420000")
    base.update(kw)
    return tuple(base[k] for k in ["source_file", "line_no", "month", "town", "flat_type", "block", "street_name",
                                    "storey_range", "floor_area_sqm", "flat_model", "lease_commence_date",
                                    "remaining_lease", "resale_price"])


def test_title_case_follows_python(spark):
    words = ["C'WEALTH CRES", "3GEN", "multi-generation", "ST VINRIRAL'S RD", "", None]
    df = spark.createDataFrame([(w,) for w in words], "w string")
    got = [r[0] for r in df.select(title_case("w")).collect()]
    assert got == [w.title() if w is not None else None for w in words]
