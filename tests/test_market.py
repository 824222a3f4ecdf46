"""Market queries agree with their reference SQL on the stored tables."""

import pytest

from resalekit.operators import market
from tests.helpers import assert_matches_sql

CASES = [
    (market.price_trend_job, market.PRICE_TREND_SQL, True),
    (market.street_price_trend_job, market.STREET_PRICE_TREND_SQL, True),
    (market.segment_year_summary_job, market.SEGMENT_YEAR_SUMMARY_SQL, False),
    (market.town_summary_job, market.TOWN_SUMMARY_SQL, True),
    (market.town_comparison_job, market.TOWN_COMPARISON_SQL, True),
    (market.flat_type_breakdown_job, market.FLAT_TYPE_BREAKDOWN_SQL, True),
    (market.monthly_volume_job, market.MONTHLY_VOLUME_SQL, True),
    (market.segment_trend_job, market.SEGMENT_TREND_SQL, True),
    (market.town_benchmarks_job, market.TOWN_BENCHMARKS_SQL, True),
    (market.lease_decay_job, market.LEASE_DECAY_SQL, True),
    (market.attribute_ranges_job, market.ATTRIBUTE_RANGES_SQL, False),
    (market.coverage_counts_job, market.COVERAGE_COUNTS_SQL, False),
    (market.distinct_options_job, market.DISTINCT_OPTIONS_SQL, True),
    (market.floor_options_job, market.FLOOR_OPTIONS_SQL, True),
    (market.market_momentum_job, market.MARKET_MOMENTUM_SQL, False),
    (market.series_summary_job, market.SERIES_SUMMARY_SQL, False),
    (market.town_price_bands_job, market.TOWN_PRICE_BANDS_SQL, False),
    (market.top_type_trend_job, market.TOP_TYPE_TREND_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_market_query_matches_sql(spark, sf001, job, sql, ordered):
    assert_matches_sql(job(spark, sf001), sf001, sql, ordered=ordered)


def test_price_trend_rounds_half_away(spark):
    # Prices 100 and 101 have mean and median 100.5, which round to 101.
    rows = [(2020, 100.0, 10.0, "A"), (2020, 101.0, 10.0, "A")]
    df = spark.createDataFrame(rows, "year int, resale_price double, floor_area_sqm double, town string")
    out = market.price_trend(df).collect()[0]
    assert out["avg_price"] == 101 and out["median_price"] == 101 and out["txn_count"] == 2


def test_price_trend_zero_area_gives_no_psf(spark):
    df = spark.createDataFrame([(2020, 100.0, 0.0)], "year int, resale_price double, floor_area_sqm double")
    out = market.price_trend(df).collect()[0]
    assert out["median_psf"] is None and out["avg_psf"] is None


def test_price_trend_empty_scope_is_ignored(spark):
    df = spark.createDataFrame([(2020, 100.0, 1.0, "A"), (2021, 50.0, 1.0, "B")], "year int, resale_price double, floor_area_sqm double, town string")
    assert market.price_trend(df, town="").count() == 2
    assert market.price_trend(df, town="A").count() == 1


def test_lease_decay_rounds_before_bucketing(spark):
    df = spark.createDataFrame([("T", 69.4, 1.0), ("T", 69.6, 2.0)], "town string, remaining_lease double, resale_price double")
    got = {r["lease_bucket"] for r in market.lease_decay(df, "T").collect()}
    assert got == {60, 70}


def test_price_bands_rank_rule_for_27_towns(spark):
    df = spark.createDataFrame([(f"T{i:02d}", float(i)) for i in range(27)], "town string, resale_price double")
    sizes = [r["count"] for r in market.town_price_bands(df).groupBy("band").count().orderBy("band").collect()]
    assert sizes == [6, 5, 6, 5, 5]
    sizes = [r["count"] for r in market.town_price_bands(df, "ntile").groupBy("band").count().orderBy("band").collect()]
    assert sizes == [6, 6, 5, 5, 5]


def test_floor_options_skip_reversed_ranges(spark):
    df = spark.createDataFrame([("01 TO 03",), ("09 TO 07",), ("HIGH",)], "storey_range string")
    assert [r["floor"] for r in market.floor_options(df).collect()] == [1, 2, 3]
