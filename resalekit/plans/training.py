"""Training, tuning and batch scoring of price models with MLlib.

The feature table is built and written once per run. Tuning trials are seeded fits on the recent
subset; their results are kept, and used again while data and settings stay the same. A run's folder
holds its model and all that serving needs. One registered run is active, and every job that values
flats loads it instead of training its own.
"""

from __future__ import annotations

import json
import math
import random
from datetime import datetime, timezone

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from resalekit.operators import features as fe
from resalekit.operators import attribution, forest, geo, models, valuation
from resalekit.operators.valuation_checks import DEFAULT_RATE
from resalekit.plans.registry import Registry
from resalekit.session import checkpoint_dir, scratch_path, shared_path
from resalekit.sources import sinks
from resalekit.sources.tables import Tables

MISSING = -1.0
DEFAULT_GBT = {"maxDepth": 6, "maxIter": 60, "stepSize": 0.1, "subsamplingRate": 0.8, "maxBins": 64, "minInstancesPerNode": 5}
#: Settings tried before a run is trained, and the trees of each try.
TRIALS, TRIAL_TREES = 2, 10
ROWS_PER_PART = 200_000
#: A forest works on every row once a tree, so its parts are smaller.
ROWS_PER_FOREST_PART = 5_000
# Seeded random-search space for the boosted trees.
SEARCH_SPACE = {
    "maxDepth": [4, 5, 6, 7, 8],
    "stepSize": [0.05, 0.08, 0.1, 0.15, 0.2],
    "subsamplingRate": [0.6, 0.7, 0.8, 0.9, 1.0],
    "minInstancesPerNode": [1, 3, 5, 10, 20],
}


def assembled(features: DataFrame, cols=fe.MODEL_FEATURES) -> DataFrame:
    """Feature vector with missing values as -1 (trees split them apart) and the target ``log_price``."""
    filled = features.select("*", *[F.coalesce(F.col(c).cast("double"), F.lit(MISSING)).alias(f"_f_{c}") for c in cols])
    va = VectorAssembler(inputCols=[f"_f_{c}" for c in cols], outputCol="features")
    return va.transform(filled).drop(*[f"_f_{c}" for c in cols])


def with_weights(features: DataFrame, rate: float = 0.006) -> DataFrame:
    train = features.filter(F.col("split") == "train")
    w = fe.recency_weights(train, rate)
    return features.join(w, "txn_id", "left").withColumn("weight", F.coalesce("weight", F.lit(1.0)))


def gbt(params: dict, validation: bool = True, seed: int = 42) -> GBTRegressor:
    est = GBTRegressor(featuresCol="features", labelCol="log_price", weightCol="weight", seed=seed, lossType="squared", **params)
    if validation:
        est = est.setValidationIndicatorCol("is_val")
        est.set(est.validationTol, 1e-4)
    if params.get("maxIter", 0) > 10:
        est = est.setCheckpointInterval(10)
    return est


def fit_boosted(data: DataFrame, params: dict) -> tuple:
    """Fit on train rows, stopping on validation rows; returns (model, trees used)."""
    spark = data.sparkSession
    checkpoint_dir(spark)
    d = data.filter(F.col("split").isin("train", "validation")).withColumn("is_val", F.col("split") == "validation")
    model = gbt(params).fit(d)
    return model, len(model.trees)


def validation_rmse(model, data: DataFrame) -> float:
    pred = model.transform(data.filter(F.col("split") == "validation"))
    err = F.expm1("prediction") - F.col("resale_price")
    return pred.agg(F.sqrt(F.avg(err * err))).first()[0]


def fingerprint(data: DataFrame) -> str:
    """A text that changes when the rows, features, weights or splits of a training table do, or the search itself."""
    rows = data.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*data.columns).cast("decimal(38,0)"))).first()
    return json.dumps([str(v) for v in rows] + [fe.MODEL_FEATURES, SEARCH_SPACE, TRIAL_TREES, DEFAULT_GBT, "rmse of prices"], sort_keys=True)


def tune(data: DataFrame, subset: DataFrame, trials: int, seed: int, store: str | None = None) -> dict:
    """Seeded random search minimising validation RMSE in price units.

    Trials saved in ``store`` are used again only if they were made with the same settings on the same data.
    """
    train_part = data.join(subset.select("txn_id"), "txn_id", "left_semi")
    tune_data = dealt_in_large_parts(train_part.unionByName(data.filter(F.col("split") == "validation"))).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return search_settings(tune_data, trials, seed, store)
    finally:
        tune_data.unpersist()


def search_settings(tune_data: DataFrame, trials: int, seed: int, store: str | None = None) -> dict:
    """The trials of ``tune`` on the rows they are fitted and judged on."""
    spark = tune_data.sparkSession
    made_with, done = fingerprint(tune_data.withColumn("features", vector_to_array("features"))), {}
    previous = sinks.read_current(spark, store) if store else None
    if previous is not None:
        done = {r["params"]: r["rmse"] for r in previous.where(F.col("made_with") == made_with).collect()}  # a row per trial
    rng = random.Random(seed)
    results = []
    for i in range(trials):
        params = {**DEFAULT_GBT, **{k: rng.choice(v) for k, v in SEARCH_SPACE.items()}, "maxIter": TRIAL_TREES}
        key = json.dumps(params, sort_keys=True)
        if key not in done:
            done[key] = float(validation_rmse(fit_boosted(tune_data, params)[0], tune_data))
            if store:
                sinks.append_part(spark.createDataFrame([(made_with, key, done[key])], "made_with STRING, params STRING, rmse DOUBLE"), store)
        results.append((i, params, done[key]))
    best = min(results, key=lambda r: (r[2], r[0]))
    return {"trials": results, "best": best[1]}


def dealt_in_large_parts(data: DataFrame, rows: int | None = None) -> DataFrame:
    """The rows in even parts of about ``rows`` (``ROWS_PER_PART``) rows, in the order of their ids.

    They are read in as many tasks as the table has parts and then dealt out. Merging the parts instead
    would make a few tasks read the whole table, and leave the parts of large files as large as they are.
    """
    return data.repartition(data.count() // (rows or ROWS_PER_PART) + 1, "txn_id").sortWithinPartitions("txn_id")


def training_table(features: DataFrame, path: str) -> DataFrame:
    """Vectors, target, weight and split of all rows, written once and read in a few large parts.

    Fitting trees runs several jobs a level over this table, so small parts would cost more than they share.
    A fit draws its samples by the rows' places, so a single part has the order that a shuffle by id gives.
    """
    spark = features.sparkSession
    assembled(with_weights(features)).select("txn_id", "split", "resale_price", "log_price", "weight", "features").write.parquet(path)
    data = spark.read.parquet(path)
    if data.count() >= ROWS_PER_PART:
        return dealt_in_large_parts(data)
    shuffle_part = F.pmod(F.hash("txn_id"), F.lit(int(spark.conf.get("spark.sql.shuffle.partitions"))))
    return data.coalesce(1).sortWithinPartitions(shuffle_part, "txn_id")


def serving_encodings(features: DataFrame) -> DataFrame:
    """The mean log price per town and per model over training rows, and over all of them (``name`` null)."""
    train = features.filter(F.col("split") == "train")
    by = [train.groupBy(F.col(c).alias("name")).agg(F.avg("log_price").alias("enc")).where("name is not null").select(F.lit(c).alias("kind"), "name", "enc") for c in ("town", "flat_model")]
    overall = train.agg(F.avg("log_price").alias("enc")).select(F.lit("all").alias("kind"), F.lit(None).cast("string").alias("name"), "enc")
    return by[0].union(by[1]).union(overall)


def train_price_model(features: DataFrame, run_dir: str, trials: int = TRIALS, seed: int = 42, params: dict | None = None, trial_store: str | None = None) -> dict:
    """Tune, fit with early stopping, refit on train plus validation with the stopped tree count, and
    write what serving needs: model, feature order, encodings, market snapshot and metrics per split.

    Given ``params`` are taken as they are. Returns the run's register row and its scored rows.
    """
    spark = features.sparkSession
    features.write.parquet(f"{run_dir}/features")
    features = spark.read.parquet(f"{run_dir}/features")
    data = training_table(features, f"{run_dir}/vectors").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        chosen = dict(params or DEFAULT_GBT)
        if trials and not params:
            subset = fe.tuning_subset(features.filter(F.col("split") == "train"))
            best = tune(data, subset, trials, seed, trial_store or f"{run_dir}/trials")["best"]
            chosen = {**best, "maxIter": DEFAULT_GBT["maxIter"]}
        _, trees = fit_boosted(data, chosen)
        refit_data = data.filter(F.col("split").isin("train", "validation")).withColumn(
            "weight", F.when(F.col("split") == "validation", F.lit(1.0)).otherwise(F.col("weight"))
        )
        final = gbt({**chosen, "maxIter": max(1, trees)}, validation=False, seed=seed).fit(refit_data)
        PipelineModel(stages=[final]).write().save(f"{run_dir}/model")
        final.transform(data).select("txn_id", "split", "resale_price", "log_price", "prediction").write.parquet(f"{run_dir}/scored")
    finally:
        data.unpersist()
    scored = spark.read.parquet(f"{run_dir}/scored")
    preds = scored.select(F.lit("gbt").alias("model"), "split", "txn_id", F.col("log_price").alias("log_actual"), F.col("prediction").alias("log_pred"))
    metrics = spark.read.parquet(sinks.write_version(models.regression_metrics(preds), f"{run_dir}/metrics"))
    serving_encodings(features).write.parquet(f"{run_dir}/encodings")
    fe.market_snapshot(features).write.parquet(f"{run_dir}/snapshot")
    meta = spark.createDataFrame([(json.dumps(list(fe.MODEL_FEATURES)), json.dumps(chosen), trees)], "feature_order STRING, params STRING, trees INT")
    sinks.write_version(meta, f"{run_dir}/manifest")
    found = {(r["split"], m): r[m] for r in metrics.collect() for m in ("mape", "rmse", "r2")}
    row = {
        "run_id": run_dir.rstrip("/").rsplit("/", 1)[-1], "run_dir": run_dir, "trained_at": datetime.now(timezone.utc).replace(tzinfo=None),
        **{f"{split}_mape": found.get((split, "mape")) for split in ("train", "validation", "test")},
        "test_rmse": found.get(("test", "rmse")), "test_r2": found.get(("test", "r2")),
    }
    return {"run": row, "scored": scored, "metrics": metrics, "trees": trees, "params": chosen}


def price_model_training_job(spark: SparkSession, tables_dir: str, run_dir: str | None = None, trials: int = TRIALS) -> DataFrame:
    t = Tables(spark, tables_dir)
    out = train_price_model(fe.training_features(t.resale_prices, t.rate_lines, t.towns), run_dir or scratch_path(spark, "run"), trials=trials)
    test = out["scored"].filter(F.col("split") == "test")
    return test.select("txn_id", "resale_price", F.expm1("prediction").alias("predicted_price"))


def hyperparameter_search_job(spark: SparkSession, tables_dir: str, store: str | None = None, trials: int = 4, seed: int = 7) -> DataFrame:
    t = Tables(spark, tables_dir)
    features = fe.training_features(t.resale_prices, t.rate_lines, t.towns)
    data = training_table(features, f"{scratch_path(spark, 'search')}/vectors").persist(StorageLevel.MEMORY_AND_DISK)
    subset = fe.tuning_subset(fe.temporal_split(t.resale_prices).filter(F.col("split") == "train"))
    try:
        result = tune(data, subset, trials, seed, store or shared_path(spark, "trials"))
    finally:
        data.unpersist()
    rows = [(i, json.dumps(p, sort_keys=True), float(r)) for i, p, r in result["trials"]]
    return spark.createDataFrame(rows, "trial INT, params STRING, val_rmse DOUBLE")


def random_forest_baseline_job(spark: SparkSession, tables_dir: str, trees: int = 300, group: int = 100) -> DataFrame:
    """The forest baseline: 300 trees, depth 20, 5 rows per leaf, 70% of features per split, seed 42, unweighted.

    Trees are fitted in groups whose predictions are averaged, so that no more than ``group`` trees and
    their samples are in memory at once.
    """
    t = Tables(spark, tables_dir)
    features = fe.training_features(t.resale_prices, t.rate_lines, t.towns)
    data = training_table(features, f"{scratch_path(spark, 'forest')}/vectors")
    train, test = (dealt_in_large_parts(data.filter(F.col("split") == split), ROWS_PER_FOREST_PART) for split in ("train", "test"))
    train, parts = train.persist(StorageLevel.MEMORY_AND_DISK), []
    try:
        for i in range(0, trees, group):
            path = f"{scratch_path(spark, 'forest')}/predictions"
            forest.forest_predictions(train, test, min(group, trees - i), depth=20, min_rows=5, share=0.7, seed=42 + i).write.parquet(path)
            parts.append(path)
    finally:
        train.unpersist()
    mean = spark.read.parquet(*parts).groupBy("txn_id").agg(F.expm1(F.avg("prediction")).alias("predicted_price"))
    return test.select("txn_id", "resale_price").join(mean, "txn_id")


def split_diagnostics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.split_diagnostics(fe.temporal_split(Tables(spark, tables_dir).resale_prices))


# ----------------------------------------------------------- batch scoring


def serving_features(completed: DataFrame, distances: DataFrame, snapshot: DataFrame, sales: DataFrame, rates: DataFrame,
                     encodings: DataFrame, towns: DataFrame, as_of_year: int = valuation.AS_OF_YEAR, month_num: int = 6) -> DataFrame:
    """The model's feature row for each completed request.

    Rolling market values come from the segment snapshot, else the overall
    snapshot; growth anchors on the last full year before ``as_of_year``
    and looks back 1 and 5 calendar years; rates take the latest month.
    """
    req = completed.join(distances, "request_id")
    ordinals = F.create_map(*[F.lit(x) for kv in fe.FLAT_TYPE_ORDINALS.items() for x in kv])
    mid = valuation._storey_mid(F.col("storey_range"))
    age = F.greatest(F.lit(as_of_year) - F.col("lease_commence"), F.lit(0))
    base = req.select(
        "request_id", "town", "flat_type", "flat_model",
        F.coalesce(F.try_element_at(ordinals, F.col("flat_type")), F.lit(4)).alias("flat_type_ordinal"),
        F.col("floor_area").alias("floor_area_sqm"), mid.alias("storey_midpoint"), age.alias("flat_age"),
        F.greatest(F.lit(99) - age, F.lit(0)).cast("double").alias("remaining_lease"),
        F.col("lease_commence").alias("lease_commence_date"),
        F.lit(math.sin(2 * math.pi * month_num / 12)).alias("month_sin"),
        F.lit(math.cos(2 * math.pi * month_num / 12)).alias("month_cos"),
        F.lit(as_of_year).alias("year"), *[F.col(c) for c in geo.PROXIMITY_COLUMNS],
    )
    mature = towns.select(F.col("name").alias("_tn"), F.col("is_mature_estate").cast("int").alias("is_mature_estate"))
    base = base.join(F.broadcast(mature), base["town"] == mature["_tn"], "left").drop("_tn").withColumn(
        "is_mature_estate", F.coalesce("is_mature_estate", F.lit(0)))
    seg = snapshot.filter(F.col("town").isNotNull()).select(F.col("town").alias("_st"), F.col("flat_type").alias("_sft"),
                                                          *[F.col(c).alias(f"_s_{c}") for c in fe.ROLLING_COLUMNS])
    glob = snapshot.filter(F.col("town").isNull()).first()
    out = base.join(seg, (base["town"] == seg["_st"]) & (base["flat_type"] == seg["_sft"]), "left")
    out = out.select("*", *[F.coalesce(F.col(f"_s_{c}"), F.lit(glob[c] if glob else 0.0)).alias(c) for c in fe.ROLLING_COLUMNS])
    yearly = sales.groupBy("town", "flat_type", "year").agg(F.avg("resale_price").alias("_m"))
    anchor = as_of_year - 1
    g1 = yearly.filter(F.col("year") == anchor).select(F.col("town").alias("_a_t"), F.col("flat_type").alias("_a_ft"), F.col("_m").alias("_p1"))
    g2 = yearly.filter(F.col("year") == anchor - 1).select(F.col("town").alias("_b_t"), F.col("flat_type").alias("_b_ft"), F.col("_m").alias("_p2"))
    g6 = yearly.filter(F.col("year") == anchor - 5).select(F.col("town").alias("_c_t"), F.col("flat_type").alias("_c_ft"), F.col("_m").alias("_p6"))
    out = out.join(g1, (out["town"] == g1["_a_t"]) & (out["flat_type"] == g1["_a_ft"]), "left")
    out = out.join(g2, (out["town"] == g2["_b_t"]) & (out["flat_type"] == g2["_b_ft"]), "left")
    out = out.join(g6, (out["town"] == g6["_c_t"]) & (out["flat_type"] == g6["_c_ft"]), "left")
    out = out.withColumn("town_yoy_appreciation_lag1", F.coalesce(F.when(F.col("_p2") > 0, (F.col("_p1") - F.col("_p2")) / F.col("_p2")), F.lit(0.0)))
    out = out.withColumn("town_5yr_cagr_lag1", F.coalesce(F.when((F.col("_p1") > 0) & (F.col("_p6") > 0), F.pow(F.col("_p1") / F.col("_p6"), 0.2) - 1), F.lit(0.0)))
    last_rate = rates.orderBy(F.desc("month")).first()
    out = out.withColumn("sora_3m", F.lit(float(last_rate["sora_3m"]) if last_rate else DEFAULT_RATE))
    out = out.withColumn("sora_3m_change_3m", F.lit(float(last_rate["sora_3m_change_3m"] or 0.0) if last_rate else 0.0))
    overall = encodings.where("kind = 'all'").select("enc").scalar()
    for column in ("town", "flat_model"):
        own = encodings.where(F.col("kind") == column).select(F.col("name").alias(column), F.col("enc").alias("_own"))
        out = out.join(own, column, "left").withColumn(f"{column}_enc", F.coalesce("_own", overall)).drop("_own")
    return out.select("request_id", "town", "flat_type", *fe.MODEL_FEATURES)


def release_price_model(spark: SparkSession, tables_dir: str, runs_dir: str, trials: int = TRIALS, params: dict | None = None) -> dict:
    """Train one run from the stored tables, register it under ``runs_dir`` and return the active run."""
    t = Tables(spark, tables_dir)
    features = fe.training_features(t.resale_prices, t.rate_lines, t.towns)
    run = train_price_model(features, f"{runs_dir}/run-{sinks.new_version_id()}", trials, params=params, trial_store=f"{runs_dir}/trials")["run"]
    register = Registry(spark, f"{runs_dir}/registry")
    register.register(run)
    return register.active()


def runs_folder(spark: SparkSession, tables_dir: str) -> str:
    """The shared folder of the runs trained on this sales table as it is now."""
    sales = Tables(spark, tables_dir).resale_prices
    rows, digest = sales.agg(F.count(F.lit(1)), F.sum(F.xxhash64("txn_id", "month", "resale_price").cast("decimal(38,0)"))).first()
    return f"{shared_path(spark, 'price-models')}/{rows}-{digest}"


def active_run(spark: SparkSession, tables_dir: str, runs_dir: str | None = None) -> dict:
    """The active run for the stored sales; only where none is registered yet is one trained."""
    runs_dir = runs_dir or runs_folder(spark, tables_dir)
    return Registry(spark, f"{runs_dir}/registry").active() or release_price_model(spark, tables_dir, runs_dir)


def request_features(spark: SparkSession, tables_dir: str, run: dict, requests: DataFrame | None = None) -> DataFrame:
    """The model's feature row of every saved request (or of ``requests``), from what the run has saved."""
    t = Tables(spark, tables_dir)
    requests = valuation.requests_from_saved(t.saved_predictions) if requests is None else requests
    completed = valuation.complete_requests(requests, t.resale_prices)
    distances = valuation.resolve_distances(requests, geo.block_attributes(t.resale_prices))
    saved = {name: spark.read.parquet(f"{run['run_dir']}/{name}") for name in ("snapshot", "encodings")}
    return serving_features(completed, distances, saved["snapshot"], t.resale_prices, fe.rate_history_load(t.rate_lines), saved["encodings"], t.towns)


def score_requests(rows: DataFrame, run: dict) -> DataFrame:
    """``request_id`` with the saved model's price and its band from the run's test error, in whole numbers."""
    model = PipelineModel.load(f"{run['run_dir']}/model")
    price, error = F.bround(F.expm1("prediction"), 0), run["test_mape"] / 100
    scored = model.transform(assembled(rows)).select("request_id", price.alias("predicted_price"))
    band = [F.greatest(F.lit(0.0), F.bround(F.col("predicted_price") * F.lit(x), 0)) for x in (1 - error, 1 + error)]
    return scored.select("request_id", "predicted_price", band[0].alias("price_low"), band[1].alias("price_high"))


def value_saved_requests(spark: SparkSession, tables_dir: str, run: dict, out_dir: str) -> DataFrame:
    """Value every saved request with ``run`` and commit the valuations as a new version of their table."""
    rows = score_requests(request_features(spark, tables_dir, run), run)
    return spark.read.parquet(sinks.write_version(rows, f"{out_dir}/saved_valuations"))


def saved_valuation_refresh_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None, runs_dir: str | None = None) -> DataFrame:
    return value_saved_requests(spark, tables_dir, active_run(spark, tables_dir, runs_dir), out_dir or scratch_path(spark, "valuations"))


def price_model_release_job(spark: SparkSession, tables_dir: str, runs_dir: str | None = None) -> DataFrame:
    """Train and register a run, and compare the active run's valuations with the saved ones."""
    runs_dir = runs_dir or runs_folder(spark, tables_dir)
    run = release_price_model(spark, tables_dir, runs_dir)
    valued = value_saved_requests(spark, tables_dir, run, runs_dir)
    saved = Tables(spark, tables_dir).saved_predictions.select(F.col("id").alias("request_id"), F.col("predicted_price").alias("saved_price"))
    return valued.join(saved, "request_id").select(
        "request_id", F.lit(run["run_id"]).alias("run_id"), F.lit(run["test_mape"]).alias("test_mape"), "predicted_price", "price_low", "price_high",
        "saved_price", (F.col("predicted_price") - F.col("saved_price")).alias("change"),
    )


def serving_features_job(spark: SparkSession, tables_dir: str, runs_dir: str | None = None) -> DataFrame:
    return request_features(spark, tables_dir, active_run(spark, tables_dir, runs_dir))


def town_estimates_job(spark: SparkSession, tables_dir: str, runs_dir: str | None = None) -> DataFrame:
    """Each town's representative flat, valued with the active price model."""
    t = Tables(spark, tables_dir)
    run = active_run(spark, tables_dir, runs_dir)

    def scorer(completed: DataFrame) -> DataFrame:
        flats = valuation.representative_requests(t.resale_prices, t.towns)
        prices = score_requests(request_features(spark, tables_dir, run, flats), run)
        return completed.join(prices.select("request_id", F.col("predicted_price").alias("price")), "request_id", "left")

    return valuation.town_estimates(t.resale_prices, t.towns, scorer)


def feature_contributions_job(spark: SparkSession, tables_dir: str, runs_dir: str | None = None) -> DataFrame:
    run = active_run(spark, tables_dir, runs_dir)
    trees = attribution.load_trees(spark, f"{run['run_dir']}/model")
    return attribution.feature_contributions(request_features(spark, tables_dir, run), trees, fe.MODEL_FEATURES, missing=MISSING)


def dollar_impacts_job(spark: SparkSession, tables_dir: str, runs_dir: str | None = None) -> DataFrame:
    return attribution.dollar_impacts(feature_contributions_job(spark, tables_dir, runs_dir))


def price_driver_ranking_job(spark: SparkSession, tables_dir: str, k: int = 5, direction: str | None = None, runs_dir: str | None = None) -> DataFrame:
    """The top price drivers of every saved request; the amounts are written first, so that no task sorts for both steps at once."""
    path = f"{scratch_path(spark, 'price-drivers')}/impacts"
    dollar_impacts_job(spark, tables_dir, runs_dir).write.parquet(path)
    return attribution.rank_price_drivers(spark.read.parquet(path), k, direction)


def run_history(registry: DataFrame, as_of=None, limit: int = 40, stale_days: int = 45) -> DataFrame:
    """The latest ``limit`` valid runs (with a test MAPE): metrics, active flag, train-test gap and staleness."""
    valid = registry.filter(F.col("test_mape").isNotNull())
    ref = F.lit(as_of).cast("timestamp") if as_of is not None else F.current_timestamp()
    latest = valid.orderBy(F.desc("trained_at"), F.desc("run_dir")).limit(limit)
    age = F.datediff(ref, F.col("trained_at"))
    return latest.select(
        "run_dir", "trained_at", "train_mape", "validation_mape", "test_mape", "test_rmse", "test_r2", "is_active",
        (F.col("test_mape") - F.col("train_mape")).alias("train_test_gap"), age.alias("age_days"), (age > stale_days).alias("stale"),
    )


def run_history_job(spark: SparkSession, tables_dir: str, runs_dir: str | None = None) -> DataFrame:
    """The runs registered for the stored sales; the first one is trained if there is none."""
    runs_dir = runs_dir or runs_folder(spark, tables_dir)
    active_run(spark, tables_dir, runs_dir)
    return run_history(Registry(spark, f"{runs_dir}/registry").runs())
