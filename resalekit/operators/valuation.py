"""Batch valuation of saved requests: completion, distances, comparables,
scenarios and per-flat labels.

Requests are valued as a table. Lookups against the sales store are first
reduced to aggregates keyed by scope (town and flat type, optionally street
and block), so each request joins a handful of small keyed tables instead of
scanning sales. A scorer is any function that adds a ``price`` column to a
frame of completed requests; scenario operators explode the scenario values
and score once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from resalekit.functions import round_half_even, round_half_up
from resalekit.operators import geo
from resalekit.sources.tables import Tables

AS_OF_YEAR = 2026
DEFAULT_AREA = 90.0
DEFAULT_MODEL = "Model A"
DEFAULT_STOREY = "07 TO 09"
LEASE_AGE_DEFAULT = 35
Scorer = Callable[[DataFrame], DataFrame]

# Proximity values used when neither block, street nor town has one.
DISTANCE_DEFAULTS = {
    "dist_mrt": 1.0,
    "dist_cbd": 12.0,
    "dist_primary_school": 0.5,
    "dist_major_mall": 1.5,
    "dist_hawker_centre": 0.8,
    "hawker_count_1km": 2.0,
    "dist_high_demand_primary_school": 2.0,
    "high_demand_primary_count_1km": 0.0,
}


def _blank_to_null(c: str) -> Column:
    return F.when(F.trim(F.col(c).cast("string")) != "", F.col(c))


def requests_from_saved(saved: DataFrame) -> DataFrame:
    """Saved valuations as requests: ``request_id``, upper-cased town, empty text as missing."""
    return saved.select(
        F.col("id").alias("request_id"),
        F.upper(F.trim("town")).alias("town"),
        F.trim("flat_type").alias("flat_type"),
        _blank_to_null("flat_model").alias("flat_model"),
        _blank_to_null("storey_range").alias("storey_range"),
        _blank_to_null("street_name").alias("street_name"),
        _blank_to_null("block").alias("block"),
        F.col("floor_area").cast("double").alias("floor_area"),
        F.col("lease_commence").cast("int").alias("lease_commence"),
        "user_id", "predicted_price", "created_at",
    )


def _storey_mid(c: Column) -> Column:
    lo = F.regexp_extract(c, r"(\d+)\s+TO\s+(\d+)", 1).try_cast("double")
    hi = F.regexp_extract(c, r"(\d+)\s+TO\s+(\d+)", 2).try_cast("double")
    bare = F.trim(c).try_cast("double")
    return F.coalesce((lo + hi) / 2, bare)


def place_means(sales: DataFrame) -> DataFrame:
    """Mean area and lease start of every place in a segment, as wide or narrow as requests name it.

    Column ``_level``: 0 = the whole town and flat type, 1 = a street, 2 = a block number, 3 = both. Sales
    are aggregated once to single blocks; the wider levels roll up from there.
    """
    sums = ("area_sum", "area_n", "lease_sum", "lease_n")
    blocks = sales.groupBy("town", "flat_type", "street_name", "block").agg(
        F.sum("floor_area_sqm").alias("area_sum"), F.count("floor_area_sqm").alias("area_n"),
        F.sum("lease_commence_date").alias("lease_sum"), F.count("lease_commence_date").alias("lease_n"),
    )
    segment = ["town", "flat_type"]
    places = [[*segment, *narrower] for narrower in ([], ["street_name"], ["block"], ["street_name", "block"])]
    rolled = blocks.groupingSets(places, *segment, "street_name", "block").agg(F.grouping_id().alias("_id"), *[F.sum(c).alias(c) for c in sums])
    # grouping_id has a bit for each column that is rolled up: 2 for the street, 1 for the block
    return rolled.select(
        (F.when(F.col("_id") < 2, 1).otherwise(0) + F.when(F.col("_id") % 2 == 0, 2).otherwise(0)).alias("_level"),
        "town", "flat_type", "street_name", "block",
        F.when(F.col("area_n") > 0, round_half_up(F.col("area_sum") / F.col("area_n"), 1)).alias("_mean_area"),
        F.when(F.col("lease_n") > 0, round_half_up(F.col("lease_sum") / F.col("lease_n")).cast("int")).alias("_mean_lease"),
    )


def _sorted_values(sales: DataFrame, keys: list[str], column: str, name: str) -> DataFrame:
    return sales.filter(F.col(column) != "").groupBy(*keys).agg(F.array_sort(F.collect_set(column)).alias(name))


def complete_requests(requests: DataFrame, sales: DataFrame, as_of_year: int = AS_OF_YEAR) -> DataFrame:
    """Fill missing request fields, bring the others to values that occur, and record each assumption.

    Area and lease start: the mean of the place (the town and flat type, narrowed to street and block where
    given), else 90 m2 and ``as_of_year - 35``. Model: the segment's spelling of the given one, else its first
    by name. Storey: the given range if the segment (else the town) has it, else the one with the nearest
    midpoint, the lower on ties; the upper middle of the sorted ranges when none is given. Without any to
    choose from, the given value stays, else 'Model A' and '07 TO 09'. ``assumptions`` names the fields that
    were missing or replaced.
    """
    level = F.when(F.col("street_name").isNotNull(), 1).otherwise(0) + F.when(F.col("block").isNotNull(), 2).otherwise(0)
    segment = ["town", "flat_type"]
    place = place_means(sales).withColumnsRenamed({c: f"_{c}" for c in (*segment, "street_name", "block")})
    req = requests.withColumn("_wanted", level)
    at_place = (
        (req["_wanted"] == place["_level"]) & (req["town"] == place["_town"]) & (req["flat_type"] == place["_flat_type"])
        & req["street_name"].eqNullSafe(place["_street_name"]) & req["block"].eqNullSafe(place["_block"])
    )
    joined = req.join(place, at_place, "left").drop("_town", "_flat_type", "_street_name", "_block")
    joined = joined.join(_sorted_values(sales, segment, "flat_model", "_models"), segment, "left")
    joined = joined.join(_sorted_values(sales, segment, "storey_range", "_ranges"), segment, "left")
    joined = joined.join(_sorted_values(sales, ["town"], "storey_range", "_town_ranges"), "town", "left")

    same_model = F.filter("_models", lambda m: F.lower(m) == F.lower("flat_model"))
    model = F.coalesce(F.get(same_model, 0), F.get("_models", 0), "flat_model", F.lit(DEFAULT_MODEL))
    ranges = F.coalesce("_ranges", "_town_ranges")
    asked = _storey_mid(F.upper("storey_range"))
    by_distance = F.transform(ranges, lambda r: F.struct(F.abs(_storey_mid(r) - asked).alias("away"), _storey_mid(r).alias("mid"), r.alias("range")))
    nearest = F.array_min(F.filter(by_distance, lambda r: r["away"].isNotNull()))["range"]
    middle = F.get(ranges, F.floor(F.size(ranges) / 2).cast("int"))
    own = F.when(F.array_contains(ranges, F.col("storey_range")), F.col("storey_range"))
    storey = F.coalesce(own, nearest, middle, "storey_range", F.lit(DEFAULT_STOREY))
    filled = joined.select(
        "request_id", "town", "flat_type", model.alias("flat_model"), storey.alias("storey_range"),
        F.coalesce("floor_area", "_mean_area", F.lit(DEFAULT_AREA)).alias("floor_area"),
        F.coalesce("lease_commence", "_mean_lease", F.lit(as_of_year - LEASE_AGE_DEFAULT)).cast("int").alias("lease_commence"),
        "street_name", "block",
        F.struct("flat_model", "storey_range", "floor_area", "lease_commence").alias("_given"),
    )
    changed = [
        F.when(F.col(f"_given.{c}").isNull() | (F.lower(F.col(f"_given.{c}").cast("string")) != F.lower(F.col(c).cast("string"))), F.lit(c))
        for c in ("flat_model", "storey_range")
    ] + [F.when(F.col(f"_given.{c}").isNull(), F.lit(c)) for c in ("floor_area", "lease_commence")]
    return filled.select("request_id", "town", "flat_type", "flat_model", "storey_range", "floor_area", "lease_commence",
                         F.array_compact(F.array(*changed)).alias("assumptions"), "street_name", "block")


def request_completion_job(spark: SparkSession, tables_dir: str, as_of_year: int = AS_OF_YEAR) -> DataFrame:
    t = Tables(spark, tables_dir)
    out = complete_requests(requests_from_saved(t.saved_predictions), t.resale_prices, as_of_year)
    return out.select("request_id", "town", "flat_type", "flat_model", "storey_range", "floor_area", "lease_commence", "assumptions")


# -------------------------------------------------------- distance resolution


def resolve_distances(requests: DataFrame, blocks: DataFrame) -> DataFrame:
    """Per request and proximity column: its block's value, else its street's mean, else its town's mean, else a constant.

    ``blocks`` are rows of :func:`resalekit.operators.geo.block_attributes`.
    ``source`` names the tier used for ``dist_mrt``.
    """
    cols = list(DISTANCE_DEFAULTS)
    b = blocks.select(F.col("block").alias("_b"), F.col("street_name").alias("_s"), *[F.col(c).alias(f"b_{c}") for c in cols])
    s = blocks.groupBy(F.col("town").alias("_st_town"), F.upper(F.trim("street_name")).alias("_st")).agg(
        *[F.avg(c).alias(f"s_{c}") for c in cols]
    )
    t = blocks.groupBy(F.col("town").alias("_t_town")).agg(*[F.avg(c).alias(f"t_{c}") for c in cols])
    r = requests.select("request_id", "town", "street_name", "block")
    j = r.join(b, (r["block"] == b["_b"]) & (r["street_name"] == b["_s"]), "left")
    j = j.join(s, (j["town"] == s["_st_town"]) & (F.upper(F.trim(j["street_name"])) == s["_st"]), "left")
    j = j.join(t, j["town"] == t["_t_town"], "left")
    values = [F.coalesce(f"b_{c}", f"s_{c}", f"t_{c}", F.lit(v)).cast("double").alias(c) for c, v in DISTANCE_DEFAULTS.items()]
    source = (
        F.when(F.col("b_dist_mrt").isNotNull(), "block").when(F.col("s_dist_mrt").isNotNull(), "street")
        .when(F.col("t_dist_mrt").isNotNull(), "town").otherwise("default")
    )
    return j.select("request_id", *values, source.alias("source"))


def distance_resolution_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return resolve_distances(requests_from_saved(t.saved_predictions), geo.block_attributes(t.resale_prices))


# ------------------------------------------------------------ scenario sweeps


def band(price: Column, mape: float, widen: Column | float = 0.0):
    """(low, high) of a price with relative error ``mape`` percent, widened by ``1 + widen``."""
    w = F.lit(mape) * (F.lit(1.0) + widen) / 100.0
    return round_half_even(F.greatest(F.lit(0.0), price * (1 - w))), round_half_even(price * (1 + w))


def forecast_timeline(requests: DataFrame, scorer: Scorer, as_of_year: int = AS_OF_YEAR, mape: float = 4.0,
                      offsets=range(6), month_num: int = 6) -> DataFrame:
    """Price of each request for ``as_of_year + offset``; the band widens by 15% per year ahead."""
    years = requests.select("*", F.explode(F.array(*[F.lit(o) for o in offsets])).alias("offset"))
    years = years.withColumn("year", F.lit(as_of_year) + F.col("offset")).withColumn("month_num", F.lit(month_num))
    scored = scorer(years)
    price = round_half_even(F.col("price"))
    lo, hi = band(F.col("predicted_price"), mape, F.lit(0.15) * F.col("offset"))
    out = scored.select("request_id", F.col("offset").cast("int").alias("offset"), F.col("year").cast("int").alias("year"), price.alias("predicted_price"))
    return out.select("*", lo.alias("price_low"), hi.alias("price_high"))


def seasonal_sweep(requests: DataFrame, scorer: Scorer, as_of_year: int = AS_OF_YEAR, current_month: int = 6) -> DataFrame:
    """Score each request in all twelve months; rank months (1 = dearest, ties by month) and compare with the current one."""
    months = requests.select("*", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month_num")).withColumn("year", F.lit(as_of_year))
    scored = scorer(months).select("request_id", "month_num", F.col("price").cast("double").alias("price"))
    w = Window.partitionBy("request_id")
    rank = F.row_number().over(w.orderBy(F.desc("price"), "month_num"))
    current = F.max(F.when(F.col("month_num") == current_month, F.col("price"))).over(w)
    spread = F.max("price").over(w) - F.min("price").over(w)
    out = scored.select("request_id", F.col("month_num").cast("int").alias("month_num"), "price", rank.cast("int").alias("rank"),
                        (F.col("price") - current).alias("diff_vs_current"), spread.alias("spread"))
    return out.select("request_id", "month_num", "price", "rank", "diff_vs_current",
                      (F.col("rank") <= 3).alias("is_best"), (F.col("rank") >= 10).alias("is_worst"), "spread")


# Distances in metres at which a new station is tried.
WHAT_IF_DISTANCES_M = (50, 100, 200, 300, 500, 750, 1000, 1500, 2000, 3000, 5000)


def transit_what_if(requests: DataFrame, scorer: Scorer, distances_m=WHAT_IF_DISTANCES_M) -> DataFrame:
    """Price change if a station opened ``d`` metres away, for every ``d`` strictly closer than today's ``dist_mrt``."""
    base = scorer(requests).select("*", F.col("price").alias("base_price")).drop("price")
    trials = base.select("*", F.explode(F.array(*[F.lit(d) for d in distances_m])).alias("distance_m"))
    trials = trials.filter(F.col("distance_m") / 1000.0 < F.col("dist_mrt")).withColumn("dist_mrt", F.col("distance_m") / 1000.0)
    scored = scorer(trials)
    change = F.col("price") - F.col("base_price")
    return scored.select(
        "request_id", F.col("distance_m").cast("int").alias("distance_m"), "base_price", F.col("price").alias("new_price"),
        change.alias("change"), round_half_even(change / F.col("base_price") * 100, 1).alias("change_pct"),
    )


# -------------------------------------------------------------- flat labels


def lease_watch(sales: DataFrame, as_of_year: int = AS_OF_YEAR, horizon: int = 5) -> DataFrame:
    """Years until 60 years of lease remain, the threshold year, a status, and the first forecast year below 60."""
    rem = F.col("remaining_lease")
    first_offset = F.when(rem < 60, F.lit(0)).otherwise(F.floor(rem - 60) + 1)
    first_year = F.when(first_offset <= horizon, F.lit(as_of_year) + first_offset)
    status = F.when(rem < 60, "below").when(rem < 65, "within_5").otherwise("above")
    ok = rem.isNotNull()
    return sales.select(
        "txn_id",
        F.when(ok, round_half_even(rem - 60, 1)).alias("years_to_60"),
        F.when(ok, F.col("lease_commence_date") + 39).cast("int").alias("threshold_year"),
        F.when(ok, status).alias("status"),
        F.when(ok, first_year).cast("int").alias("first_forecast_year_below_60"),
    )


def lease_watch_job(spark: SparkSession, tables_dir: str, as_of_year: int = AS_OF_YEAR) -> DataFrame:
    return lease_watch(Tables(spark, tables_dir).resale_prices, as_of_year)


LEASE_WATCH_SQL = """
SELECT txn_id,
  CASE WHEN remaining_lease IS NOT NULL THEN round_even(remaining_lease - 60, 1) END AS years_to_60,
  CASE WHEN remaining_lease IS NOT NULL THEN lease_commence_date + 39 END AS threshold_year,
  CASE WHEN remaining_lease IS NULL THEN NULL WHEN remaining_lease < 60 THEN 'below' WHEN remaining_lease < 65 THEN 'within_5' ELSE 'above' END AS status,
  (SELECT CAST(min(y) AS INTEGER) FROM range(2026, 2032) t(y) WHERE remaining_lease - (y - 2026) < 60) AS first_forecast_year_below_60
FROM resale_prices
"""


def buyer_segments(sales: DataFrame, towns: DataFrame) -> DataFrame:
    """Buyer profiles each flat suits, in a fixed order; a null input makes its test false."""
    mature = towns.filter(F.col("is_mature_estate")).select(F.col("name").alias("_mature"))
    j = sales.join(F.broadcast(mature), sales["town"] == mature["_mature"], "left")
    t = lambda cond, tag: F.when(F.coalesce(cond, F.lit(False)), F.lit(tag))
    tags = F.array_compact(F.array(
        t((F.col("floor_area_sqm") > 100) & (F.col("dist_primary_school") < 1), "family"),
        t((F.col("flat_type") == "3 Room") & F.col("_mature").isNotNull(), "downsizer"),
        t((F.col("storey_midpoint") > 15) & (F.col("dist_mrt") < 0.5), "professional"),
        t(F.col("remaining_lease") < 60, "cash_buyer"),
    ))
    return j.select("txn_id", tags.alias("tags"))


def buyer_segments_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return buyer_segments(t.resale_prices, t.towns)


BUYER_SEGMENTS_SQL = """
SELECT s.txn_id, list_filter([
  CASE WHEN coalesce(floor_area_sqm > 100 AND dist_primary_school < 1, false) THEN 'family' END,
  CASE WHEN flat_type = '3 Room' AND s.town IN (SELECT name FROM towns WHERE is_mature_estate) THEN 'downsizer' END,
  CASE WHEN coalesce(storey_midpoint > 15 AND dist_mrt < 0.5, false) THEN 'professional' END,
  CASE WHEN coalesce(remaining_lease < 60, false) THEN 'cash_buyer' END], lambda x: x IS NOT NULL) AS tags
FROM resale_prices s
"""


def market_shock_labels(rolling: DataFrame, rates: DataFrame) -> DataFrame:
    """Severity and direction of the recent price-per-area move, and whether the rate moved notably.

    One row per sale in ``rates``; sales before the first rolling month count as unmoved.
    """
    j = rates.select("txn_id", "sora_3m_change_3m").join(rolling.select("txn_id", "psf_change_1m_vs_3m"), "txn_id", "left")
    x = F.coalesce("psf_change_1m_vs_3m", F.lit(0.0))
    severity = F.when(F.abs(x) >= 0.05, "sharp").when(F.abs(x) >= 0.025, "noticeable").otherwise("stable")
    direction = F.when(x > 0.0025, "up").when(x < -0.0025, "down").otherwise("flat")
    return j.select("txn_id", severity.alias("severity"), direction.alias("direction"),
                    (F.abs(F.col("sora_3m_change_3m")) >= 0.25).alias("rate_note"))


def market_shock_labels_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from resalekit.operators import features

    t = Tables(spark, tables_dir)
    rates = features.sale_rate_features(t.resale_prices, features.rate_history_load(t.rate_lines))
    return market_shock_labels(features.rolling_market_medians(t.resale_prices), rates)


# --------------------------------------------------------- comparable sales

TIERS = ("block", "street", "town")


def comparable_sales(requests: DataFrame, sales: DataFrame, k: int = 10, as_of_year: int = AS_OF_YEAR, min_hits: int = 5) -> DataFrame:
    """Newest ``k`` comparable sales of each request at the narrowest scope that has any.

    For every scope key the newest ``k`` sales and the candidate count are
    precomputed (top-k per key is limited per partition before the shuffle);
    each request then joins six small keyed tables (three tiers, with and
    without its storey range) and picks its tier.
    """
    recent = sales.filter(F.col("year") >= F.lit(as_of_year - 5)).select(
        "txn_id", "month", "town", "flat_type", "street_name", "block", "storey_range"
    )
    tier_keys = {"block": ["street_name", "block"], "street": ["street_name"], "town": []}
    tables = {}
    for tier, extra in tier_keys.items():
        for with_storey in (False, True):
            keys = ["town", "flat_type"] + extra + (["storey_range"] if with_storey else [])
            w = Window.partitionBy(*keys).orderBy(F.desc("month"), F.desc("txn_id"))
            top = recent.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= k)
            lists = top.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("_rn", "txn_id"))).alias("hits"))
            counts = recent.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
            name = f"{tier}{'_s' if with_storey else ''}"
            tables[name] = lists.join(counts, keys).select(*[F.col(c).alias(f"{name}__{c}") for c in keys],
                                                           F.col("hits").alias(f"{name}_hits"), F.col("n").alias(f"{name}_n"))
    req = requests.select("request_id", "town", "flat_type", "street_name", "block", "storey_range")
    j = req
    for name, tbl in tables.items():
        keys = [c.split("__", 1)[1] for c in tbl.columns if "__" in c]
        cond = None
        for c in keys:
            e = j[c] == tbl[f"{name}__{c}"]
            cond = e if cond is None else cond & e
        j = j.join(tbl, cond, "left").drop(*[f"{name}__{c}" for c in keys])
    has_block = F.col("street_name").isNotNull() & F.col("block").isNotNull()
    has_street = F.col("street_name").isNotNull()
    applicable = {"block": has_block, "street": has_street, "town": F.lit(True)}

    def choose(sfx: str):
        pick = None
        for tier in reversed(TIERS):
            ok = applicable[tier] & (F.coalesce(F.col(f"{tier}{sfx}_n"), F.lit(0)) > 0)
            val = F.struct(F.lit(tier).alias("tier"), F.col(f"{tier}{sfx}_hits").alias("hits"), F.col(f"{tier}{sfx}_n").alias("n"))
            pick = F.when(ok, val) if pick is None else F.when(ok, val).otherwise(pick)
        return pick

    with_storey, without = choose("_s"), choose("")
    use_storey = F.col("storey_range").isNotNull() & with_storey.isNotNull() & (with_storey["n"] >= min_hits)
    chosen = F.when(use_storey, with_storey).otherwise(without)
    first_applicable = F.when(has_block, "block").when(has_street, "street").otherwise("town")
    picked = j.select("request_id", chosen.alias("c"), first_applicable.alias("_first"))
    out = picked.filter(F.col("c").isNotNull()).select(
        "request_id", F.col("c.tier").alias("scope"), (F.col("c.tier") != F.col("_first")).alias("widened"),
        F.explode("c.hits").alias("h"),
    )
    return out.select("request_id", F.col("h._rn").cast("int").alias("rank"), F.col("h.txn_id").alias("txn_id"), "scope", "widened")


def comparable_sales_job(spark: SparkSession, tables_dir: str, k: int = 10, as_of_year: int = AS_OF_YEAR) -> DataFrame:
    t = Tables(spark, tables_dir)
    return comparable_sales(requests_from_saved(t.saved_predictions), t.resale_prices, k, as_of_year)


def gap_to_comparables(requests: DataFrame, comparables: DataFrame, sales: DataFrame, since_year: int = 2023) -> DataFrame:
    """How far each saved valuation lies from its comparables' mean price, else from its town and type mean."""
    comp = comparables.join(sales.select("txn_id", "resale_price"), "txn_id").groupBy("request_id").agg(F.avg("resale_price").alias("_c"))
    seg = sales.filter(F.col("year") >= F.lit(since_year)).groupBy(F.col("town").alias("_t"), F.col("flat_type").alias("_ft")).agg(
        F.avg("resale_price").alias("_s")
    )
    r = requests.select("request_id", "town", "flat_type", "predicted_price")
    j = r.join(comp, "request_id", "left").join(seg, (r["town"] == seg["_t"]) & (r["flat_type"] == seg["_ft"]), "left")
    ref = F.coalesce("_c", "_s")
    basis = F.when(F.col("_c").isNotNull(), "comparables").when(F.col("_s").isNotNull(), "town")
    gap = F.col("predicted_price") - ref
    return j.select("request_id", ref.alias("reference"), gap.alias("gap"), F.try_divide(gap * 100, ref).alias("gap_pct"), basis.alias("basis"))


def gap_to_comparables_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    req = requests_from_saved(t.saved_predictions)
    return gap_to_comparables(req, comparable_sales(req, t.resale_prices), t.resale_prices)


# --------------------------------------------------------- popular segments


def popular_segments(saved: DataFrame, sales: DataFrame, k: int = 3, recent: int = 500) -> DataFrame:
    """Commonest segments among the latest saved valuations, topped up from the busiest towns' most traded types."""
    latest = saved.orderBy(F.desc("created_at"), F.desc("id")).limit(recent)
    segs = latest.groupBy(F.upper(F.trim("town")).alias("town"), "flat_type").agg(
        F.count(F.lit(1)).alias("saved_count"), F.avg("predicted_price").alias("avg_predicted_price")
    )
    top = segs.orderBy(F.desc("saved_count"), "town", "flat_type").limit(k).collect()
    rows = [(i + 1, r["town"], r["flat_type"], int(r["saved_count"]), r["avg_predicted_price"], "saved") for i, r in enumerate(top)]
    if len(rows) < k:
        listed = {(r[1], r[2]) for r in rows}
        towns = sales.groupBy("town").count().orderBy(F.desc("count"), "town").limit(k + len(listed)).collect()
        for tr in towns:
            if len(rows) >= k:
                break
            types = sales.filter(F.col("town") == tr["town"]).groupBy("flat_type").count().orderBy(F.desc("count"), "flat_type").collect()
            for ty in types:
                if (tr["town"], ty["flat_type"]) not in listed:
                    rows.append((len(rows) + 1, tr["town"], ty["flat_type"], 0, None, "market"))
                    listed.add((tr["town"], ty["flat_type"]))
                    break
    schema = "rank INT, town STRING, flat_type STRING, saved_count BIGINT, avg_predicted_price DOUBLE, source STRING"
    return saved.sparkSession.createDataFrame(rows, schema)


def popular_segments_job(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    t = Tables(spark, tables_dir)
    return popular_segments(t.saved_predictions, t.resale_prices, k)


# ------------------------------------------------------ property comparison

# Attributes compared within a user's saved valuations and whether lower is better.
COMPARED_ATTRIBUTES = (("predicted_price", True), ("floor_area", False), ("lease_commence", False))


def compare_properties(saved: DataFrame) -> DataFrame:
    """Per user and attribute: best and worst saved valuation (first in time wins ties).

    Needs at least two non-null values that are not all equal.
    """
    parts = [F.struct(F.lit(a).alias("attribute"), F.col(a).cast("double").alias("v"), F.lit(1.0 if low else -1.0).alias("sign"))
             for a, low in COMPARED_ATTRIBUTES]
    long = saved.select("user_id", "id", "created_at", F.explode(F.array(*parts)).alias("p")).select(
        "user_id", "id", "created_at", "p.*"
    ).filter(F.col("v").isNotNull())
    g = long.groupBy("user_id", "attribute").agg(
        F.count(F.lit(1)).alias("_n"), F.min("v").alias("_lo"), F.max("v").alias("_hi"),
        F.min_by("id", F.struct(F.col("v") * F.col("sign"), F.col("created_at"), F.col("id"))).alias("best_id"),
        F.min_by("id", F.struct(-F.col("v") * F.col("sign"), F.col("created_at"), F.col("id"))).alias("worst_id"),
    )
    return g.filter((F.col("_n") >= 2) & (F.col("_lo") != F.col("_hi"))).select("user_id", "attribute", "best_id", "worst_id")


def compare_properties_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return compare_properties(Tables(spark, tables_dir).saved_predictions)


COMPARE_PROPERTIES_SQL = """
WITH l AS (
  SELECT user_id, id, created_at, 'predicted_price' AS attribute, predicted_price AS v, 1.0 AS sign FROM saved_predictions
  UNION ALL SELECT user_id, id, created_at, 'floor_area', floor_area, -1.0 FROM saved_predictions
  UNION ALL SELECT user_id, id, created_at, 'lease_commence', CAST(lease_commence AS DOUBLE), -1.0 FROM saved_predictions
), f AS (SELECT * FROM l WHERE v IS NOT NULL)
SELECT user_id, attribute, arg_min(id, (v * sign, created_at, id)) AS best_id, arg_min(id, (-v * sign, created_at, id)) AS worst_id
FROM f GROUP BY user_id, attribute HAVING count(*) >= 2 AND min(v) <> max(v)
"""


# --------------------------------------------------------------- trade-offs

LEASE_SPREAD_YEARS = 10
AREA_SPREAD_SQM = 10
STATION_SPREAD_KM = 0.2


def key_tradeoff(requests: DataFrame, distances: DataFrame, as_of_year: int = AS_OF_YEAR) -> DataFrame:
    """Per comparison set (a user's saved valuations): the first trade-off that applies.

    'lease' when remaining leases differ by more than 10 years (best value =
    lowest price per lease year), else 'area' when areas differ by more than
    10 m2 (lowest price per m2), else 'station' when station distances
    differ by at least 0.2 km (nearest station). A valuation that lacks a value
    takes no part in its comparison. Sets with fewer than two
    valuations or no applicable trade-off give no row.
    """
    r = requests.join(distances.select("request_id", "dist_mrt"), "request_id", "left")
    lease = F.greatest(F.lit(0), F.lit(99) - (F.lit(as_of_year) - F.col("lease_commence")))
    r = r.withColumn("_lease", F.when(F.col("lease_commence").isNotNull(), lease)).withColumn("_per_year", F.try_divide("predicted_price", F.when(F.col("_lease") > 0, F.col("_lease"))))
    r = r.withColumn("_psf", F.try_divide("predicted_price", F.when(F.col("floor_area") > 0, F.col("floor_area"))))
    g = r.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("_n"),
        (F.max("_lease") - F.min("_lease")).alias("lease_spread"),
        (F.max("floor_area") - F.min("floor_area")).alias("area_spread"),
        (F.max("dist_mrt") - F.min("dist_mrt")).alias("station_spread"),
        F.min_by("request_id", F.when(F.col("_per_year").isNotNull(), F.struct("_per_year", "request_id"))).alias("_best_lease"),
        F.min_by("request_id", F.when(F.col("_psf").isNotNull(), F.struct("_psf", "request_id"))).alias("_best_area"),
        F.min_by("request_id", F.when(F.col("dist_mrt").isNotNull(), F.struct("dist_mrt", "request_id"))).alias("_best_station"),
    ).filter(F.col("_n") >= 2)
    pick = (
        F.when(F.col("lease_spread") > LEASE_SPREAD_YEARS, F.struct(F.lit("lease").alias("t"), F.col("lease_spread").cast("double").alias("s"), F.col("_best_lease").alias("b")))
        .when(F.col("area_spread") > AREA_SPREAD_SQM, F.struct(F.lit("area").alias("t"), F.col("area_spread").cast("double").alias("s"), F.col("_best_area").alias("b")))
        .when(F.col("station_spread") >= STATION_SPREAD_KM, F.struct(F.lit("station").alias("t"), F.col("station_spread").cast("double").alias("s"), F.col("_best_station").alias("b")))
    )
    out = g.select("user_id", pick.alias("p")).filter(F.col("p").isNotNull())
    return out.select("user_id", F.col("p.t").alias("tradeoff"), F.col("p.s").alias("spread"), F.col("p.b").alias("best_request_id"))


def key_tradeoff_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    req = requests_from_saved(t.saved_predictions)
    return key_tradeoff(req, resolve_distances(req, geo.block_attributes(t.resale_prices)))


# -------------------------------------------------- comparison factor ranking

MICRO_FACTORS = ("floor_area", "remaining_lease", "storey_midpoint", "dist_mrt", "dist_primary_school", "dist_hawker_centre",
                 "dist_major_mall", "dist_high_demand_primary_school")
MACRO_FACTORS = ("town_avg_price", "town_volume", "town_dist_cbd", "is_mature_estate")


def town_factors(sales: DataFrame, towns: DataFrame, since_year: int = 2023) -> DataFrame:
    """Per town: recent mean price, recent sales count, mean distance to the city centre, maturity."""
    recent = sales.filter(F.col("year") >= F.lit(since_year)).groupBy("town").agg(
        F.avg("resale_price").alias("town_avg_price"), F.count(F.lit(1)).cast("double").alias("town_volume")
    )
    cbd = sales.groupBy("town").agg(F.avg("dist_cbd").alias("town_dist_cbd"))
    mature = towns.select(F.col("name").alias("town"), F.col("is_mature_estate").cast("double").alias("is_mature_estate"))
    return recent.join(cbd, "town", "full").join(mature, "town", "left")


def comparison_factor_ranking(completed: DataFrame, distances: DataFrame, factors: DataFrame, k: int = 2,
                              as_of_year: int = AS_OF_YEAR) -> DataFrame:
    """Per user's comparison set: the ``k`` micro (property) and macro (town) factors with the largest
    ``(max - min) / mean``; macro factors divide by the mean over all towns, booleans score 1 when they differ."""
    r = completed.join(distances.drop("source"), "request_id").withColumn("storey_midpoint", _storey_mid(F.col("storey_range")))
    left = F.greatest(F.lit(0), F.lit(99) - (F.lit(as_of_year) - F.col("lease_commence")))
    r = r.withColumn("remaining_lease", F.when(F.col("lease_commence").isNotNull(), left)).join(factors, "town", "left")
    parts = [F.struct(F.lit("micro").alias("grp"), F.lit(c).alias("factor"), F.col(c).cast("double").alias("v")) for c in MICRO_FACTORS]
    parts += [F.struct(F.lit("macro").alias("grp"), F.lit(c).alias("factor"), F.col(c).cast("double").alias("v")) for c in MACRO_FACTORS]
    long = r.select("user_id", F.explode(F.array(*parts)).alias("p")).select("user_id", "p.*").filter(F.col("v").isNotNull())
    g = long.groupBy("user_id", "grp", "factor").agg(
        F.count(F.lit(1)).alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi"), F.avg("v").alias("mean")
    ).filter(F.col("n") >= 2)
    town_means = factors.select(F.explode(F.array(*[F.struct(F.lit(c).alias("factor"), F.col(c).cast("double").alias("v"))
                                                     for c in MACRO_FACTORS])).alias("p")).select("p.*").groupBy("factor").agg(
        F.avg("v").alias("town_mean"))
    g = g.join(F.broadcast(town_means), "factor", "left")
    denom = F.when(F.col("grp") == "macro", F.coalesce("town_mean", "mean")).otherwise(F.col("mean"))
    score = F.when(F.col("factor") == "is_mature_estate", F.when(F.col("hi") != F.col("lo"), 1.0).otherwise(0.0)).otherwise(
        F.try_divide(F.col("hi") - F.col("lo"), F.abs(denom)))
    scored = g.withColumn("score", score).filter(F.col("score") > 0)
    w = Window.partitionBy("user_id", "grp").orderBy(F.desc("score"), "factor")
    top = scored.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return top.select("user_id", F.col("grp").alias("group"), F.col("rank").cast("int").alias("rank"), "factor", "score")


def comparison_factor_ranking_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    req = requests_from_saved(t.saved_predictions)
    completed = complete_requests(req, t.resale_prices).join(req.select("request_id", "user_id"), "request_id")
    distances = resolve_distances(req, geo.block_attributes(t.resale_prices))
    return comparison_factor_ranking(completed, distances, town_factors(t.resale_prices, t.towns))


# ------------------------------------------------------------ town estimates


def representative_requests(sales: DataFrame, towns: DataFrame) -> DataFrame:
    """One request per valid town: its most traded flat type (ties by name), other fields left to completion."""
    counts = sales.groupBy("town", "flat_type").agg(F.count(F.lit(1)).alias("n"))
    top = counts.groupBy("town").agg(F.min_by("flat_type", F.struct(-F.col("n"), F.col("flat_type"))).alias("flat_type"))
    valid = towns.select(F.col("name").alias("town"))
    req = valid.join(top, "town", "left").filter(F.col("flat_type").isNotNull())
    return req.select(
        F.xxhash64("town").alias("request_id"), "town", "flat_type",
        *[F.lit(None).cast("string").alias(c) for c in ("flat_model", "storey_range", "street_name", "block")],
        F.lit(None).cast("double").alias("floor_area"), F.lit(None).cast("int").alias("lease_commence"),
    )


def town_estimates(sales: DataFrame, towns: DataFrame, scorer: Scorer, as_of_year: int = AS_OF_YEAR, recent_year: int = 2023) -> DataFrame:
    """Each town's representative flat valued by ``scorer``; without a score, the latest-year,
    recent, then all-time mean price. ``market_low`` and ``market_high`` are the least and greatest of these means."""
    completed = complete_requests(representative_requests(sales, towns), sales, as_of_year)
    scored = scorer(completed.withColumn("year", F.lit(as_of_year)).withColumn("month_num", F.lit(6)))
    latest = sales.groupBy("town").agg(F.max("year").alias("_ly"))
    means = sales.join(latest, "town").groupBy("town").agg(
        F.avg(F.when(F.col("year") == F.col("_ly"), F.col("resale_price"))).alias("latest_mean"),
        F.avg(F.when(F.col("year") >= recent_year, F.col("resale_price"))).alias("recent_mean"),
        F.avg("resale_price").alias("all_time_mean"),
    )
    out = scored.select("town", "flat_type", "price").join(means, "town", "left")
    estimate = F.coalesce("price", "latest_mean", "recent_mean", "all_time_mean")
    basis = F.when(F.col("price").isNotNull(), "model").when(F.col("latest_mean").isNotNull(), "latest").when(
        F.col("recent_mean").isNotNull(), "recent").when(F.col("all_time_mean").isNotNull(), "all_time")
    means = ("latest_mean", "recent_mean", "all_time_mean")
    return out.select("town", "flat_type", round_half_even(estimate).alias("estimate"), basis.alias("basis"),
                      round_half_even(F.least(*means)).alias("market_low"), round_half_even(F.greatest(*means)).alias("market_high"))
