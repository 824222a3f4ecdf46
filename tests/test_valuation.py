"""Batch valuation: completion, distances, comparables, scenarios and labels."""

import pytest
from pyspark.sql import functions as F

from resalekit.operators import geo, valuation
from tests.helpers import assert_matches_sql


@pytest.mark.parametrize("job,sql", [
    (valuation.lease_watch_job, valuation.LEASE_WATCH_SQL),
    (valuation.buyer_segments_job, valuation.BUYER_SEGMENTS_SQL),
    (valuation.compare_properties_job, valuation.COMPARE_PROPERTIES_SQL),
])
def test_valuation_matches_sql(spark, sf001, job, sql):
    assert_matches_sql(job(spark, sf001), sf001, sql)


def test_completion_fills_and_records(spark, sf001):
    out = valuation.request_completion_job(spark, sf001).collect()
    saved = {r["id"]: r for r in spark.read.parquet(f"{sf001}/saved_predictions.parquet").collect()}
    assert len(out) == len(saved)
    for r in out:
        s = saved[r["request_id"]]
        assert r["floor_area"] is not None and r["lease_commence"] is not None and r["flat_model"] and r["storey_range"]
        if s["floor_area"] is not None:
            assert r["floor_area"] == s["floor_area"] and "floor_area" not in r["assumptions"]
        else:
            assert "floor_area" in r["assumptions"]
        if s["flat_model"] in (None, ""):
            assert "flat_model" in r["assumptions"]


def test_completion_rules_on_small_rows(spark):
    # Sales and requests made up for the test, with blank and lower-case fields.
    sales = spark.createDataFrame([
        ("T", "4 Room", "S1", "1", "Model A", "01 TO 03", 90.0, 1990),
        ("T", "4 Room", "S1", "1", "Model A", "04 TO 06", 100.0, 1992),
        ("T", "4 Room", "S1", "2", "Improved", "07 TO 09", 110.0, 1994),
    ], "town string, flat_type string, street_name string, block string, flat_model string, storey_range string, "
       "floor_area_sqm double, lease_commence_date int")
    req = spark.createDataFrame([
        (1, "t ", "4 Room", "improved", "05 TO 05", None, None, None, None),
        (2, "T", "4 Room", None, None, "S1", "1", None, None),
        (3, "X", "4 Room", "", "", None, None, None, None),
    ], "id long, town string, flat_type string, flat_model string, storey_range string, street_name string, block string, "
       "floor_area double, lease_commence int").withColumn("user_id", F.lit(1)).withColumn("predicted_price", F.lit(1.0)).withColumn(
        "created_at", F.current_timestamp())
    out = {r["request_id"]: r for r in valuation.complete_requests(valuation.requests_from_saved(req), sales).collect()}
    assert out[1]["flat_model"] == "Improved" and out[1]["storey_range"] == "04 TO 06" and out[1]["floor_area"] == 100.0
    assert out[1]["lease_commence"] == 1992
    assert out[1]["assumptions"] == ["storey_range", "floor_area", "lease_commence"]
    assert out[2]["flat_model"] == "Improved" and out[2]["storey_range"] == "04 TO 06" and out[2]["floor_area"] == 95.0
    assert out[3]["flat_model"] == "Model A" and out[3]["storey_range"] == "07 TO 09" and out[3]["floor_area"] == 90.0
    assert out[3]["lease_commence"] == 1991 and out[3]["assumptions"] == ["flat_model", "storey_range", "floor_area", "lease_commence"]


def test_distance_tiers(spark, sf001):
    out = valuation.distance_resolution_job(spark, sf001)
    srcs = {r["source"] for r in out.select("source").distinct().collect()}
    assert srcs <= {"block", "street", "town", "default"} and "block" in srcs
    assert out.filter(F.col("dist_mrt").isNull()).count() == 0
    assert out.count() == spark.read.parquet(f"{sf001}/saved_predictions.parquet").count()


def test_comparables_rules(spark, sf001):
    out = valuation.comparable_sales_job(spark, sf001)
    rows = out.collect()
    sales = {r["txn_id"]: r for r in spark.read.parquet(f"{sf001}/resale_prices.parquet").collect()}
    saved = {r["id"]: r for r in spark.read.parquet(f"{sf001}/saved_predictions.parquet").collect()}
    by = {}
    for r in rows:
        by.setdefault(r["request_id"], []).append(r)
    assert by
    for rid, hits in by.items():
        hits.sort(key=lambda r: r["rank"])
        assert [h["rank"] for h in hits] == list(range(1, len(hits) + 1)) and len(hits) <= 10
        s = saved[rid]
        for h in hits:
            sale = sales[h["txn_id"]]
            assert sale["town"] == s["town"].strip().upper() and sale["flat_type"] == s["flat_type"] and sale["year"] >= 2021
            if h["scope"] == "street":
                assert sale["street_name"] == s["street_name"]
        keys = [(sales[h["txn_id"]]["month"], h["txn_id"]) for h in hits]
        assert keys == sorted(keys, reverse=True)


def test_scenarios_with_simple_scorer(spark):
    req = spark.createDataFrame([(1, 100.0, 2000, 1.0), (2, 80.0, 1990, 0.3)], "request_id long, floor_area double, lease_commence int, dist_mrt double")

    def scorer(df):
        return df.withColumn("price", F.lit(4500.0) * F.col("floor_area") + 1000 * F.col("month_num")
                             - F.lit(30000.0) * F.least(F.coalesce(F.col("dist_mrt"), F.lit(0.0)), F.lit(3.0)))

    tl = {(r["request_id"], r["offset"]): r for r in valuation.forecast_timeline(req, lambda d: d.withColumn("price", F.lit(500000.0))).collect()}
    assert (tl[(1, 5)]["price_low"], tl[(1, 5)]["price_high"]) == (465000.0, 535000.0)
    sw = valuation.seasonal_sweep(req, scorer).filter(F.col("request_id") == 1).orderBy("month_num").collect()
    assert [r["rank"] for r in sw][:2] == [12, 11] and sw[11]["rank"] == 1 and sw[11]["is_best"] and sw[0]["is_worst"]
    assert sw[5]["diff_vs_current"] == 0 and sw[0]["spread"] == 11000.0
    wi = valuation.transit_what_if(req.withColumn("month_num", F.lit(6)), scorer).collect()
    assert {r["distance_m"] for r in wi if r["request_id"] == 1} == {50, 100, 200, 300, 500, 750}
    assert {r["distance_m"] for r in wi if r["request_id"] == 2} == {50, 100, 200}
    assert all(r["change"] > 0 for r in wi)


def test_lease_watch_examples(spark):
    df = spark.createDataFrame([(1, 61.5, 1990), (2, 59.0, 1980), (3, None, 1970), (4, 80.0, 2000)], "txn_id long, remaining_lease double, lease_commence_date int")
    out = {r["txn_id"]: r for r in valuation.lease_watch(df).collect()}
    assert out[1]["status"] == "within_5" and out[1]["first_forecast_year_below_60"] == 2028 and out[1]["years_to_60"] == 1.5
    assert out[2]["status"] == "below" and out[2]["first_forecast_year_below_60"] == 2026
    assert out[3]["status"] is None and out[3]["threshold_year"] is None
    assert out[4]["first_forecast_year_below_60"] is None and out[4]["threshold_year"] == 2039


def test_key_tradeoff_order(spark):
    # Saved valuations made up for the test.
    req = spark.createDataFrame([
        (1, 1, 500000.0, 90.0, 1990), (2, 1, 600000.0, 95.0, 2010),
        (3, 2, 400000.0, 80.0, 2000), (4, 2, 480000.0, 100.0, 2005),
        (5, 3, 400000.0, 80.0, 2000), (6, 3, 410000.0, 82.0, 2001),
    ], "request_id long, user_id long, predicted_price double, floor_area double, lease_commence int")
    dist = spark.createDataFrame([(1, 0.5), (2, 0.6), (3, 0.2), (4, 1.0), (5, 0.3), (6, 0.35)], "request_id long, dist_mrt double")
    got = {r["user_id"]: (r["tradeoff"], r["best_request_id"]) for r in valuation.key_tradeoff(req, dist).collect()}
    assert got == {1: ("lease", 2), 2: ("area", 4)}


def test_comparison_factor_ranking_scores(spark):
    comp = spark.createDataFrame([
        (1, 1, "A", 100.0, 1990, "01 TO 03"), (2, 1, "B", 100.0, 2000, "10 TO 12"),
    ], "request_id long, user_id long, town string, floor_area double, lease_commence int, storey_range string")
    dist = spark.createDataFrame([(1, 1.0, 2.0, 0.5, 1.0, 2.0), (2, 1.0, 2.0, 0.5, 1.0, 2.0)],
                                 "request_id long, dist_mrt double, dist_primary_school double, dist_hawker_centre double, "
                                 "dist_major_mall double, dist_high_demand_primary_school double")
    towns = spark.createDataFrame([("A", 10.0, 5.0, 1.0, 1.0), ("B", 30.0, 5.0, 3.0, 0.0), ("C", 20.0, 5.0, 2.0, 0.0)],
                                  "town string, town_avg_price double, town_volume double, town_dist_cbd double, is_mature_estate double")
    got = {(r["group"], r["rank"]): (r["factor"], round(r["score"], 9)) for r in valuation.comparison_factor_ranking(comp, dist, towns, as_of_year=2025).collect()}
    # Three macro factors tie at 1.0; ties go by factor name.
    assert got[("macro", 1)] == ("is_mature_estate", 1.0) and got[("macro", 2)] == ("town_avg_price", 1.0)
    assert got[("micro", 1)] == ("storey_midpoint", round(9 / 6.5, 9))
    # Leases from 1990 and 2000 have 64 and 74 years left in 2025.
    assert got[("micro", 2)] == ("remaining_lease", round(10 / 69, 9))


def test_comparison_factors_of_saved_valuations_include_the_lease(spark, sf001):
    got = valuation.comparison_factor_ranking_job(spark, sf001)
    assert got.filter("factor = 'remaining_lease'").count() > 0 and got.filter("rank > 2 or score <= 0").isEmpty()
