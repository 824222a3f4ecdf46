"""Profiles of the sales store against pandas over the same table."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from resalekit.operators import profile


@pytest.fixture(scope="module")
def sales(sf0001) -> pd.DataFrame:
    return pd.read_parquet(f"{sf0001}/resale_prices.parquet")


def test_recent_transactions(spark, sf0001, sales):
    want = sales[sales.latitude.notna()].sort_values(["month", "txn_id"], ascending=False).txn_id.head(500)
    assert [r.txn_id for r in profile.recent_transactions_job(spark, sf0001).collect()] == want.tolist()


def test_missing_profile(spark, sf0001, sales):
    found = {r.column_name: r.pct_missing for r in profile.missing_profile_job(spark, sf0001).collect()}
    want = sales.isna().mean() * 100
    assert found == pytest.approx(want[want > 0].to_dict())


def test_describe_and_skew(spark, sf0001, sales):
    want = sales[profile.NUMERIC + profile.DISTANCES].astype(float).describe()
    for r in profile.describe_columns_job(spark, sf0001).collect():
        assert [r["count"], r.mean, r.std, r.min, r.p25, r.p50, r.p75, r.max] == pytest.approx(want[r.column_name].tolist())
    for r in profile.skew_profile_job(spark, sf0001).collect():
        for x, skew in ((sales[r.column_name].dropna().astype(float), r.skew), (np.log1p(sales[r.column_name].dropna().astype(float)), r.skew_log1p)):
            assert skew == pytest.approx(((x - x.mean()) ** 3).mean() / x.std(ddof=0) ** 3)


def test_correlations(spark, sf0001, sales):
    want = sales[profile.CORRELATED].astype(float).dropna().corr()
    found = profile.correlation_matrix_job(spark, sf0001).collect()
    assert len(found) == len(profile.CORRELATED) ** 2
    assert all(r.corr == pytest.approx(want.loc[r.col_a, r.col_b]) for r in found)


def test_histogram_and_density(spark, sf0001, sales):
    found = sorted(profile.price_histogram_job(spark, sf0001).collect())
    assert [r["count"] for r in found] == np.histogram(sales.resale_price.dropna(), 80)[0].tolist()
    x = np.log1p(sales.resale_price.dropna().to_numpy())
    h = x.std(ddof=1) * len(x) ** -0.2
    for r in profile.price_density_job(spark, sf0001).collect():
        assert r.density == pytest.approx(np.exp(-(((r.x - x) / h) ** 2) / 2).mean() / (h * np.sqrt(2 * np.pi)))


def test_constant_prices_fall_in_one_bin(spark):
    found = profile.price_histogram(spark.createDataFrame([(5.0,), (5.0,), (None,)], "resale_price double")).collect()
    assert sorted(r["count"] for r in found) == [0] * 79 + [2]


def test_medians_boxes_and_mix(spark, sf0001, sales):
    found = {(r.grain, r.group_value): (r.median_price, r["count"]) for r in profile.median_profile_job(spark, sf0001).collect()}
    for town, rows in sales.groupby("town"):
        assert found["town", town] == (rows.resale_price.median(), len(rows))
    assert sum(n for (grain, _), (_, n) in found.items() if grain == "quarter") == len(sales)
    for r in profile.box_stats_job(spark, sf0001).collect():
        x = sales[sales[r.by] == r.group_value].resale_price
        q1, q2, q3 = x.quantile([0.25, 0.5, 0.75])
        inside = x[(x >= q1 - 1.5 * (q3 - q1)) & (x <= q3 + 1.5 * (q3 - q1))]
        assert (r.q1, r.median, r.q3, r.whisker_lo, r.whisker_hi, r.outliers) == pytest.approx((q1, q2, q3, inside.min(), inside.max(), len(x) - len(inside)))
    want = pd.crosstab(sales.year, sales.flat_type, normalize="index") * 100
    mix = profile.flat_type_mix_job(spark, sf0001).collect()
    assert len(mix) == want.size and all(r.share_pct == pytest.approx(want.loc[r.year, r.flat_type]) for r in mix)
