"""The price model from training to valuation, on one small release."""

import datetime as dt
import threading

import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F
from resalekit.plans import training
from resalekit.plans.registry import Registry

SETTINGS = {**training.DEFAULT_GBT, "maxIter": 20}


@pytest.fixture(scope="module")
def runs(spark, sf0001_module, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("runs"))
    training.release_price_model(spark, sf0001_module, folder, params=SETTINGS)
    return folder


@pytest.fixture(scope="module")
def sf0001_module(data_root):
    return f"{data_root}/sf0.01"


def test_town_estimates_come_from_the_model(spark, sf0001_module, runs):
    found = training.town_estimates_job(spark, sf0001_module, runs).collect()
    assert found and {r.basis for r in found} == {"model"} and all(r.market_low <= r.market_high for r in found)


def test_tuning_rows_are_chosen_by_a_task_for_each_part_of_the_table(spark, monkeypatch):
    split = F.when(F.col("txn_id") % 2 == 0, "train").otherwise("validation").alias("split")
    rows = spark.range(0, 80, 1, 8).toDF("txn_id").select("txn_id", split, array_to_vector(F.array(F.lit(1.0))).alias("features"), F.spark_partition_id().alias("chosen_by"))
    seen = []
    monkeypatch.setattr(training, "fit_boosted", lambda data, params: (seen.extend(r.chosen_by for r in data.collect()), 1))
    monkeypatch.setattr(training, "validation_rmse", lambda model, data: 1.0)
    training.tune(rows, rows.filter("split = 'train'"), 1, 1)
    assert len(seen) == 80 and len(set(seen)) >= 8


def test_a_training_table_in_one_large_file_is_fitted_in_even_parts(spark, runs, tmp_out, monkeypatch):
    monkeypatch.setattr(training, "ROWS_PER_PART", 500)
    features = spark.read.parquet(f"{Registry(spark, f'{runs}/registry').active()['run_dir']}/features")
    data = training.training_table(features.coalesce(1), f"{tmp_out}/vectors")
    parts = data.groupBy(F.spark_partition_id()).count().agg(F.sum("count").alias("rows"), F.max("count").alias("largest")).first()
    assert parts.rows == features.count() > 2000 and parts.largest < 750


def test_saved_trials_count_only_for_the_same_data(spark, runs, tmp_out, monkeypatch):
    features = spark.read.parquet(f"{Registry(spark, f'{runs}/registry').active()['run_dir']}/features")
    fits = []
    monkeypatch.setattr(training, "fit_boosted", lambda data, params: (fits.append(params), 1))
    monkeypatch.setattr(training, "validation_rmse", lambda model, data: float(len(fits)))
    data = training.training_table(features, f"{tmp_out}/a")
    subset = features.filter("split = 'train'")
    search = lambda data: training.tune(data, subset, 2, 5, f"{tmp_out}/trials")["trials"]
    assert search(data) == search(data) and len(fits) == 2
    search(data.withColumn("weight", F.col("weight") + 1))
    assert len(fits) == 4


def test_two_writers_leave_one_active_run(spark, tmp_out):
    def register(i):
        errors = {"a0": 10.0, "a1": 10.5, "a2": 20.0, "a3": 9.0}
        Registry(spark, tmp_out).register({"run_id": i, "run_dir": i, "trained_at": dt.datetime(2026, 1, 1), "train_mape": 1.0, "validation_mape": 1.0,
                                           "test_mape": errors[i], "test_rmse": 1.0, "test_r2": 0.5})

    writers = [threading.Thread(target=register, args=(f"a{i}",)) for i in range(4)]
    for w in writers:
        w.start()
    for w in writers:
        w.join()
    runs = Registry(spark, tmp_out).runs().collect()
    assert sorted(r.run_id for r in runs) == ["a0", "a1", "a2", "a3"] and sum(r.is_active for r in runs) == 1
    register("a2")
    assert Registry(spark, tmp_out).active()["run_id"] != "a2"
