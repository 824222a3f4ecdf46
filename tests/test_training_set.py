"""The published training set: its source, row rules, splits and manifest."""

import json

import pytest
from pyspark.sql import functions as F

from resalekit.operators import features, geo
from resalekit.plans import training_set
from resalekit.sources import sinks


def test_a_source_asked_for_by_name_is_never_replaced(spark):
    def broken():
        raise FileNotFoundError("gone")

    assert training_set.scan_training_table(broken, lambda: "rows") == ("store", "rows")
    assert training_set.scan_training_table(lambda: "facts", broken) == ("published", "facts")
    for source in ("published", "store"):
        with pytest.raises(FileNotFoundError):
            training_set.scan_training_table(broken, broken, source)
    with pytest.raises(ValueError, match="source"):
        training_set.scan_training_table(broken, broken, "cache")


def test_training_set_follows_its_rules(spark, sf001, tmp_out):
    found = training_set.training_set_publish_job(spark, sf001, source="auto", out_dir=tmp_out).toPandas()
    sales = spark.read.parquet(f"{sf001}/resale_prices.parquet").where("year >= 2015")
    blocks = geo.block_attributes(spark.read.parquet(f"{sf001}/resale_prices.parquet")).drop("town", "sales", "latitude", "longitude")
    expected = sales.drop(*geo.PROXIMITY_COLUMNS).join(blocks, ["block", "street_name"]).dropna(subset=list(training_set.REQUIRED)).toPandas()
    months = sorted(expected.month.unique())
    expected["split"] = expected.month.map(lambda m: "test" if m in months[-3:] else "val" if m in months[-6:-3] else "train")
    expected = expected[(expected.split != "train") | (expected.resale_price > 0)]
    assert set(found.source) == {"published"}
    assert dict(zip(found.txn_id, found.split)) == dict(zip(expected.txn_id, expected.split)) and len(found) == len(expected)
    assert abs(found.set_index("txn_id").dist_mrt - expected.set_index("txn_id").dist_mrt).max() < 1e-9
    manifest = {r.split: r for r in sinks.read_current(spark, f"{tmp_out}/manifest").collect()}
    assert {s: r.rows for s, r in manifest.items()} == dict(expected.split.value_counts())
    assert manifest["test"].last_month == int(months[-1].replace("-", "")) and json.loads(manifest["val"].feature_order) == list(features.MODEL_FEATURES)
    assert set(features.MODEL_FEATURES) <= set(spark.read.parquet(manifest["test"].path).columns)


def test_an_unreadable_star_schema_gives_way_to_the_store(spark, sf0001, tmp_out):
    found = training_set.training_set_publish_job(spark, sf0001, star_dir=f"{tmp_out}/nothing", out_dir=tmp_out)
    assert {r.source for r in found.select("source").distinct().collect()} == {"store"}
    with pytest.raises(FileNotFoundError):
        training_set.training_set_publish_job(spark, sf0001, source="published", star_dir=f"{tmp_out}/nothing")


def test_names_are_trimmed_and_prices_of_zero_leave_only_training(spark):
    rows = [(i, f"2020-{m:02d}", 2020, m, " BEDOK ", "4 Room", "Model A", price) for i, (m, price) in enumerate([(m, 5.0) for m in range(1, 8)] + [(1, 0.0), (7, 0.0)])]
    rows.append((90, "2020-01", 2020, 1, "  ", "4 Room", "Model A", 5.0))
    sales = spark.createDataFrame(rows, "txn_id long, month string, year int, month_num int, town string, flat_type string, flat_model string, resale_price double")
    sales = sales.withColumns({c: F.lit(1.0) for c in training_set.REQUIRED if c not in sales.columns})
    kept = {r.txn_id: (r.split, r.town) for r in training_set.split_training_rows(training_set.filter_training_rows(sales)).collect()}
    assert kept == {i: ("train" if i == 0 else "val" if i < 4 else "test", "BEDOK") for i in [*range(7), 8]}
    with pytest.raises(features.TooFewMonths):
        training_set.split_training_rows(training_set.filter_training_rows(sales.where("month_num < 7")))
