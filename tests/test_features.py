"""Model features: splits, encodings, rolling medians, growth and rates."""

import pytest
from pyspark.sql import functions as F

from resalekit.operators import features as fe
from resalekit.sources.tables import Tables
from tests.helpers import assert_matches_sql


@pytest.mark.parametrize("job,sql", [
    (fe.temporal_split_job, fe.TEMPORAL_SPLIT_SQL),
    (fe.snapshot_target_encoding_job, fe.SNAPSHOT_TARGET_ENCODING_SQL),
    (fe.expanding_target_encoding_job, fe.EXPANDING_TARGET_ENCODING_SQL),
    (fe.recency_weights_job, fe.RECENCY_WEIGHTS_SQL),
    (fe.tuning_subset_job, fe.TUNING_SUBSET_SQL),
    (fe.rate_history_load_job, fe.RATE_HISTORY_LOAD_SQL),
    (fe.sale_rate_features_job, fe.SALE_RATE_FEATURES_SQL),
    (fe.segment_lagged_growth_job, fe.SEGMENT_LAGGED_GROWTH_SQL),
    (fe.rolling_market_medians_job, fe.ROLLING_MARKET_MEDIANS_SQL),
])
def test_features_match_sql(spark, sf001, job, sql):
    assert_matches_sql(job(spark, sf001), sf001, sql, rel=1e-9, abs_=1e-9)


def test_expanding_encoding_example(spark):
    # Rows made up for the test.
    rows = [(1, "A", 2020, 1, 1.0), (2, "B", 2020, 1, 3.0), (3, "A", 2020, 2, 5.0), (4, "B", 2020, 2, 7.0)]
    df = spark.createDataFrame(rows, "txn_id long, town string, year int, month_num int, t double")
    got = {r["txn_id"]: r["town_enc"] for r in fe.expanding_target_encode(
        df.withColumn("resale_price", F.expm1("t")).withColumn("flat_model", F.lit("M")), cols=("town",)).collect()}
    assert {k: round(v, 9) for k, v in got.items()} == {1: 4.0, 2: 1.0, 3: 1.0, 4: 3.0}


def test_expanding_encoding_across_chunks(spark):
    # Ids far apart so that rows of one month fall in different chunks.
    rows = [(i << 20, "A" if i % 2 else "B", 2020, 1 + i // 5, float(i)) for i in range(12)]
    df = spark.createDataFrame(rows, "txn_id long, town string, year int, month_num int, t double")
    df = df.withColumn("resale_price", F.expm1("t")).withColumn("flat_model", F.lit("M"))
    got = {r["txn_id"]: r["town_enc"] for r in fe.expanding_target_encode(df.repartition(5), cols=("town",)).collect()}
    ordered = sorted(rows, key=lambda r: (r[2], r[3], r[0]))
    overall = sum(r[4] for r in rows) / len(rows)
    for i, r in enumerate(ordered):
        same = [x[4] for x in ordered[:i] if x[1] == r[1]]
        alle = [x[4] for x in ordered[:i]]
        exp = sum(same) / len(same) if same else (sum(alle) / len(alle) if alle else overall)
        assert abs(got[r[0]] - exp) < 1e-9


def test_rolling_median_example(spark):
    # Monthly medians 10, 30, 20, 100, 40 in months 1, 2, 4, 5, 6 with k = 3 give 0, 10, 20, 20, 30.
    rows = [(i, "T", "4 Room", 2020, m, p, 1.0) for i, (m, p) in enumerate([(1, 10.0), (2, 30.0), (4, 20.0), (5, 100.0), (6, 40.0)])]
    df = spark.createDataFrame(rows, "txn_id long, town string, flat_type string, year int, month_num int, resale_price double, floor_area_sqm double")
    got = [r["town_flattype_median_3m"] for r in fe.rolling_market_medians(df).orderBy("txn_id").collect()]
    assert got == [0.0, 10.0, 20.0, 20.0, 30.0]


def test_split_needs_seven_months(spark):
    rows = [(i, 2020, m, 1.0) for i, m in enumerate(range(1, 7))]
    df = spark.createDataFrame(rows, "txn_id long, year int, month_num int, resale_price double")
    with pytest.raises(fe.TooFewMonths):
        fe.temporal_split(df)


def test_standardisation_uses_population_deviation(spark, sf001):
    out = fe.feature_standardisation_job(spark, sf001)
    split = fe.temporal_split(spark.read.parquet(f"{sf001}/resale_prices.parquet"))
    train_ids = split.filter(F.col("split") == "train").select("txn_id")
    z = out.filter(F.col("column_name") == "floor_area_sqm").join(train_ids, "txn_id")
    stats = z.agg(F.avg("z").alias("m"), F.stddev_pop("z").alias("s")).first()
    assert abs(stats["m"]) < 1e-9 and abs(stats["s"] - 1) < 1e-9


def test_training_features_complete(spark, sf001):
    out = fe.training_feature_build_job(spark, sf001)
    assert out.count() == fe.temporal_split(spark.read.parquet(f"{sf001}/resale_prices.parquet")).count()
    assert set(fe.MODEL_FEATURES) <= set(out.columns) and len(fe.MODEL_FEATURES) == 35
    assert out.filter(F.col("town_enc").isNull() | F.col("sora_3m").isNull()).count() == 0


def test_the_model_table_joins_no_sales_by_id(spark, sf0001):
    t = Tables(spark, sf0001)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # plans as for tables too large to broadcast
    try:
        plan = fe.training_features(t.resale_prices, t.rate_lines, t.towns)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "hashpartitioning(year" in plan and "hashpartitioning(txn_id" not in plan
