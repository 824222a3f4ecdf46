"""Usage-log, account and review analytics."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from resalekit.operators import usage
from tests.helpers import assert_matches_sql


@pytest.mark.parametrize("job,sql", [
    (usage.activity_series_job, usage.ACTIVITY_SERIES_SQL),
    (usage.online_users_job, usage.ONLINE_USERS_SQL),
    (usage.usage_quota_job, usage.USAGE_QUOTA_SQL),
    (usage.scope_changes_job, usage.SCOPE_CHANGES_SQL),
    (usage.user_activity_job, usage.USER_ACTIVITY_SQL),
    (usage.subscription_kpis_job, usage.SUBSCRIPTION_KPIS_SQL),
    (usage.revenue_trend_job, usage.REVENUE_TREND_SQL),
    (usage.top_towns_job, usage.TOP_TOWNS_SQL),
    (usage.activity_feed_job, usage.ACTIVITY_FEED_SQL),
    (usage.conversation_digest_job, usage.CONVERSATION_DIGEST_SQL),
    (usage.latest_saved_per_user_job, usage.LATEST_SAVED_PER_USER_SQL),
    (usage.review_listing_job, usage.REVIEW_LISTING_SQL),
])
def test_usage_matches_sql(spark, sf001, job, sql):
    assert_matches_sql(job(spark, sf001), sf001, sql)


def _log(spark, rows):
    """Usage-log rows made up for the test."""
    return spark.createDataFrame(rows, "id long, user_id long, feature string, created_at timestamp")


def test_debounce_example(spark):
    t0 = dt.datetime(2025, 1, 1, 12, 0, 0)
    rows = [(i + 1, 7, "map", t0 + dt.timedelta(seconds=s)) for i, s in enumerate([0, 15, 30, 45, 50])]
    rows += [(1, 7, "map", t0)]  # redelivered copy of id 1
    kept = sorted(r["id"] for r in usage.debounce_views(_log(spark, rows)).collect())
    assert kept == [1, 3, 5]


@pytest.mark.parametrize("seconds, rows_per_batch", [(3600, 10_000), (86_400, 7)])
def test_debounce_matches_sequential_rule(spark, sf0001, seconds, rows_per_batch):
    log = spark.read.parquet(f"{sf0001}/feature_view_log.parquet")
    log = log.withColumn("user_id", F.when(F.col("user_id") % 3 == 0, 0).otherwise(F.col("user_id")))  # one user with a third of the log
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows_per_batch)
    try:
        got = sorted(r["id"] for r in usage.debounce_views(log, seconds).collect())
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    last, exp = {}, []
    for r in sorted(log.dropDuplicates(["id"]).collect(), key=lambda r: (r["created_at"], r["id"])):
        key = r["user_id"], r["feature"]
        if key not in last or (r["created_at"] - last[key]).total_seconds() >= seconds:
            exp.append(r["id"])
            last[key] = r["created_at"]
    assert got == sorted(exp)


def test_scope_changes_initial_all_rule(spark):
    t0 = dt.datetime(2025, 1, 1)
    feats = ["analytics", "analytics:BEDOK", "analytics:BEDOK", "analytics:PASIR", "analytics"]
    rows = [(i, 1, f, t0 + dt.timedelta(minutes=i)) for i, f in enumerate(feats)]
    rows += [(10, 2, "analytics:BEDOK", t0), (11, 2, "analytics", t0 + dt.timedelta(minutes=1))]
    got = {r["user_id"]: (r["events"], r["changes"]) for r in usage.scope_changes(_log(spark, rows)).collect()}
    assert got == {1: (5, 2), 2: (2, 1)}


def test_samples_are_seeded_and_whole(spark, sf001):
    sales = spark.read.parquet(f"{sf001}/resale_prices.parquet")
    a = [r["txn_id"] for r in usage.sample_rows(sales, 500, seed=3).collect()]
    b = [r["txn_id"] for r in usage.sample_rows(sales.repartition(7), 500, seed=3).collect()]
    c = [r["txn_id"] for r in usage.sample_rows(sales, 500, seed=4).collect()]
    assert sorted(a) == sorted(b) and len(set(a)) == 500 and set(a) != set(c)
    everything = usage.sample_rows(sales, 10**9, seed=1).count()
    assert everything == sales.dropna(subset=["resale_price", "floor_area_sqm", "flat_type", "town"]).count()
    t = spark.read.parquet(f"{sf001}/reviews.parquet")
    u = spark.read.parquet(f"{sf001}/users.parquet")
    picked = usage.sample_reviews(t, u, n=50, min_rating=9, seed=1).collect()
    assert len(picked) <= 20 and all(r["rating"] >= 5 for r in picked)
