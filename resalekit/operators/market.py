"""Market queries over the cleaned sales store.

Every query is an aggregation that Spark computes partially on each
partition (map-side combine) before shuffling on the grouping key, so the
shuffle carries one small record per group and partition rather than one per
sale. Scope arguments (town, flat type, street, block) are applied only when
given, which keeps the predicates simple enough to be pushed into the
Parquet scan.

Each query has a DataFrame operator and a job of ``(spark, tables_dir)`` that
reads the stored tables. Reference SQL (DuckDB dialect, tables registered as
views under their names) states the same results for testing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from resalekit.functions import apply_scope, given, interp_median, round_half_even, round_half_up
from resalekit.sources.tables import Tables

RECENT_YEAR = 2023


def _psf():
    return F.try_divide(F.col("resale_price"), F.when(F.col("floor_area_sqm") != 0, F.col("floor_area_sqm")))


# ---------------------------------------------------------------- price_trend


def price_trend(sales: DataFrame, town=None, flat_type=None, street_name=None, block=None) -> DataFrame:
    """Yearly price statistics, optionally narrowed to a town, flat type, street or block.

    Money values are rounded half away from zero; ``avg_psf`` repeats the
    median price per square metre, as the dashboards expect.
    """
    scoped = apply_scope(sales, town=town, flat_type=flat_type, street_name=street_name, block=block)
    out = scoped.groupBy("year").agg(
        F.avg("resale_price").alias("avg_price"),
        interp_median("resale_price").alias("median_price"),
        F.min("resale_price").alias("min_price"),
        F.max("resale_price").alias("max_price"),
        F.count(F.lit(1)).alias("txn_count"),
        interp_median(_psf()).alias("median_psf"),
    )
    return out.select(
        "year",
        round_half_up("avg_price").alias("avg_price"),
        round_half_up("median_price").alias("median_price"),
        round_half_up("min_price").alias("min_price"),
        round_half_up("max_price").alias("max_price"),
        "txn_count",
        round_half_up("median_psf").alias("avg_psf"),
        round_half_up("median_psf").alias("median_psf"),
    ).orderBy("year")


def price_trend_job(spark: SparkSession, tables_dir: str, town=None, flat_type=None, street_name=None, block=None) -> DataFrame:
    return price_trend(Tables(spark, tables_dir).resale_prices, town, flat_type, street_name, block)


PRICE_TREND_SQL = """
SELECT year,
       round(avg(resale_price)) AS avg_price,
       round(quantile_cont(resale_price, 0.5)) AS median_price,
       round(min(resale_price)) AS min_price,
       round(max(resale_price)) AS max_price,
       count(*) AS txn_count,
       round(quantile_cont(CASE WHEN floor_area_sqm <> 0 THEN resale_price / floor_area_sqm END, 0.5)) AS avg_psf,
       round(quantile_cont(CASE WHEN floor_area_sqm <> 0 THEN resale_price / floor_area_sqm END, 0.5)) AS median_psf
FROM resale_prices
GROUP BY year
ORDER BY year
"""


def approx_price_trend(sales: DataFrame, town=None, flat_type=None, street_name=None, block=None, accuracy: int = 10000) -> DataFrame:
    """Yearly counts with an approximate median price (quantile sketch).

    ``percentile_approx`` keeps a fixed-size summary per group, so memory does
    not grow with the number of sales in a year; relative rank error is about
    ``1 / accuracy``.
    """
    scoped = apply_scope(sales, town=town, flat_type=flat_type, street_name=street_name, block=block)
    return scoped.groupBy("year").agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.percentile_approx("resale_price", 0.5, accuracy).alias("median_price"),
    ).orderBy("year")


def approx_price_trend_job(spark: SparkSession, tables_dir: str, town=None, flat_type=None, street_name=None, block=None) -> DataFrame:
    return approx_price_trend(Tables(spark, tables_dir).resale_prices, town, flat_type, street_name, block)


# --------------------------------------------------------- street_price_trend


def street_price_trend(sales: DataFrame, town=None, flat_type=None, street_name=None, block=None) -> DataFrame:
    """Yearly price statistics per town and street, all rounded to whole numbers."""
    scoped = apply_scope(sales, town=town, flat_type=flat_type, street_name=street_name, block=block)
    out = scoped.groupBy("town", "street_name", "year").agg(
        F.avg("resale_price").alias("avg_price"),
        interp_median("resale_price").alias("median_price"),
        F.min("resale_price").alias("min_price"),
        F.max("resale_price").alias("max_price"),
        F.count(F.lit(1)).alias("txn_count"),
        F.avg("floor_area_sqm").alias("avg_area"),
        interp_median(_psf()).alias("psf"),
    )
    return out.select(
        "town",
        "street_name",
        "year",
        *[round_half_up(c).alias(c) for c in ("avg_price", "median_price", "min_price", "max_price")],
        "txn_count",
        round_half_up("avg_area").alias("avg_area"),
        round_half_up("psf").alias("psf"),
    ).orderBy("town", "street_name", "year")


def street_price_trend_job(spark: SparkSession, tables_dir: str, town=None, flat_type=None, street_name=None, block=None) -> DataFrame:
    return street_price_trend(Tables(spark, tables_dir).resale_prices, town, flat_type, street_name, block)


STREET_PRICE_TREND_SQL = """
SELECT town, street_name, year,
       round(avg(resale_price)) AS avg_price,
       round(quantile_cont(resale_price, 0.5)) AS median_price,
       round(min(resale_price)) AS min_price,
       round(max(resale_price)) AS max_price,
       count(*) AS txn_count,
       round(avg(floor_area_sqm)) AS avg_area,
       round(quantile_cont(CASE WHEN floor_area_sqm <> 0 THEN resale_price / floor_area_sqm END, 0.5)) AS psf
FROM resale_prices
GROUP BY town, street_name, year
ORDER BY town, street_name, year
"""


# ------------------------------------------------------- segment_year_summary


def segment_year_summary(sales: DataFrame) -> DataFrame:
    """Per town, flat type and year: unrounded median and mean price, count, mean area and lease."""
    return sales.groupBy("town", "flat_type", "year").agg(
        interp_median("resale_price").alias("median_price"),
        F.avg("resale_price").alias("avg_price"),
        F.count(F.lit(1)).alias("transaction_count"),
        F.avg("floor_area_sqm").alias("avg_floor_area"),
        F.avg("remaining_lease").alias("avg_remaining_lease"),
    )


def segment_year_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segment_year_summary(Tables(spark, tables_dir).resale_prices)


SEGMENT_YEAR_SUMMARY_SQL = """
SELECT town, flat_type, year,
       quantile_cont(resale_price, 0.5) AS median_price,
       avg(resale_price) AS avg_price,
       count(*) AS transaction_count,
       avg(floor_area_sqm) AS avg_floor_area,
       avg(remaining_lease) AS avg_remaining_lease
FROM resale_prices GROUP BY town, flat_type, year
"""


# --------------------------------------------------------------- town_summary


def town_summary(sales: DataFrame, recent_year: int = RECENT_YEAR) -> DataFrame:
    """Per town over located sales: all-time and recent mean price and counts, and the sale-weighted centre."""
    located = sales.filter(F.col("latitude").isNotNull())
    recent = F.col("year") >= F.lit(recent_year)
    return located.groupBy("town").agg(
        round_half_up(F.avg("resale_price")).alias("avg_price"),
        round_half_up(F.avg(F.when(recent, F.col("resale_price")))).alias("recent_avg"),
        F.count(F.lit(1)).alias("total_txns"),
        F.count_if(recent).alias("recent_txns"),
        F.avg("latitude").alias("lat"),
        F.avg("longitude").alias("lng"),
    ).orderBy("town")


def town_summary_job(spark: SparkSession, tables_dir: str, recent_year: int = RECENT_YEAR) -> DataFrame:
    return town_summary(Tables(spark, tables_dir).resale_prices, recent_year)


TOWN_SUMMARY_SQL = """
SELECT town,
       round(avg(resale_price)) AS avg_price,
       round(avg(CASE WHEN year >= 2023 THEN resale_price END)) AS recent_avg,
       count(*) AS total_txns,
       count(*) FILTER (WHERE year >= 2023) AS recent_txns,
       avg(latitude) AS lat, avg(longitude) AS lng
FROM resale_prices WHERE latitude IS NOT NULL
GROUP BY town ORDER BY town
"""


# ------------------------------------------------------------ town_comparison


def town_comparison(sales: DataFrame) -> DataFrame:
    """Towns over the last two sale years, ordered by unrounded median price descending.

    The latest year is a scalar aggregate joined as a one-row table, which
    Spark broadcasts.
    """
    latest = sales.agg(F.max("year").alias("max_year"))
    recent = sales.join(F.broadcast(latest), F.col("year") >= F.col("max_year") - 1, "inner")
    out = recent.groupBy("town").agg(
        F.avg("resale_price").alias("avg_price"),
        interp_median("resale_price").alias("median_raw"),
        F.count(F.lit(1)).alias("txn_count"),
        F.avg("floor_area_sqm").alias("avg_area"),
        interp_median(_psf()).alias("psf"),
    )
    return out.orderBy(F.desc("median_raw"), "town").select(
        "town",
        round_half_up("avg_price").alias("avg_price"),
        round_half_up("median_raw").alias("median_price"),
        "txn_count",
        round_half_up("avg_area").alias("avg_area"),
        round_half_up("psf").alias("psf"),
        round_half_up("psf").alias("median_psf"),
    )


def town_comparison_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return town_comparison(Tables(spark, tables_dir).resale_prices)


TOWN_COMPARISON_SQL = """
SELECT town,
       round(avg(resale_price)) AS avg_price,
       round(quantile_cont(resale_price, 0.5)) AS median_price,
       count(*) AS txn_count,
       round(avg(floor_area_sqm)) AS avg_area,
       round(quantile_cont(CASE WHEN floor_area_sqm <> 0 THEN resale_price / floor_area_sqm END, 0.5)) AS psf,
       round(quantile_cont(CASE WHEN floor_area_sqm <> 0 THEN resale_price / floor_area_sqm END, 0.5)) AS median_psf
FROM resale_prices
WHERE year >= (SELECT max(year) FROM resale_prices) - 1
GROUP BY town
ORDER BY quantile_cont(resale_price, 0.5) DESC, town
"""


# -------------------------------------------------------- flat_type_breakdown


def flat_type_breakdown(sales: DataFrame, town=None, street_name=None, block=None, recent_year: int = RECENT_YEAR) -> DataFrame:
    """Per flat type price statistics; only recent years unless a street or block narrows the scope."""
    scoped = apply_scope(sales, town=town, street_name=street_name, block=block)
    if not (given(street_name) or given(block)):
        scoped = scoped.filter(F.col("year") >= F.lit(recent_year))
    return scoped.groupBy("flat_type").agg(
        round_half_up(F.avg("resale_price")).alias("avg_price"),
        round_half_up(interp_median("resale_price")).alias("median_price"),
        F.count(F.lit(1)).alias("txn_count"),
        round_half_up(F.avg("floor_area_sqm")).alias("avg_area"),
    ).orderBy("flat_type")


def flat_type_breakdown_job(spark: SparkSession, tables_dir: str, town=None, street_name=None, block=None) -> DataFrame:
    return flat_type_breakdown(Tables(spark, tables_dir).resale_prices, town, street_name, block)


FLAT_TYPE_BREAKDOWN_SQL = """
SELECT flat_type,
       round(avg(resale_price)) AS avg_price,
       round(quantile_cont(resale_price, 0.5)) AS median_price,
       count(*) AS txn_count,
       round(avg(floor_area_sqm)) AS avg_area
FROM resale_prices WHERE year >= 2023
GROUP BY flat_type ORDER BY flat_type
"""


# ------------------------------------------------------------- monthly_volume


def monthly_volume(sales: DataFrame, town=None) -> DataFrame:
    """Sales count and mean price per calendar month, all years pooled."""
    scoped = apply_scope(sales, town=town).filter(F.col("month_num").isNotNull())
    return scoped.groupBy(F.col("month_num").alias("month")).agg(
        F.count(F.lit(1)).alias("txn_count"),
        round_half_up(F.avg("resale_price")).alias("avg_price"),
    ).orderBy("month")


def monthly_volume_job(spark: SparkSession, tables_dir: str, town=None) -> DataFrame:
    return monthly_volume(Tables(spark, tables_dir).resale_prices, town)


MONTHLY_VOLUME_SQL = """
SELECT month_num AS month, count(*) AS txn_count, round(avg(resale_price)) AS avg_price
FROM resale_prices WHERE month_num IS NOT NULL
GROUP BY month_num ORDER BY month_num
"""


# ----------------------------------------------- segment_trend, town_benchmarks


def segment_trend(sales: DataFrame, town=None, flat_type=None) -> DataFrame:
    """Yearly mean price and count per town and flat type."""
    return apply_scope(sales, town=town, flat_type=flat_type).groupBy("town", "flat_type", "year").agg(
        round_half_up(F.avg("resale_price")).alias("avg_price"),
        F.count(F.lit(1)).alias("txn_count"),
    ).orderBy("town", "flat_type", "year")


def segment_trend_job(spark: SparkSession, tables_dir: str, town=None, flat_type=None) -> DataFrame:
    return segment_trend(Tables(spark, tables_dir).resale_prices, town, flat_type)


SEGMENT_TREND_SQL = """
SELECT town, flat_type, year, round(avg(resale_price)) AS avg_price, count(*) AS txn_count
FROM resale_prices
GROUP BY town, flat_type, year ORDER BY town, flat_type, year
"""


def town_benchmarks(sales: DataFrame, town=None, recent_year: int = RECENT_YEAR) -> DataFrame:
    """Recent benchmarks per town and flat type."""
    return apply_scope(sales, town=town).filter(F.col("year") >= F.lit(recent_year)).groupBy("town", "flat_type").agg(
        round_half_up(F.avg("resale_price")).alias("avg_price"),
        F.count(F.lit(1)).alias("txn_count"),
        round_half_up(F.avg("floor_area_sqm")).alias("avg_area"),
    ).orderBy("town", "flat_type")


def town_benchmarks_job(spark: SparkSession, tables_dir: str, town=None) -> DataFrame:
    return town_benchmarks(Tables(spark, tables_dir).resale_prices, town)


TOWN_BENCHMARKS_SQL = """
SELECT town, flat_type, round(avg(resale_price)) AS avg_price, count(*) AS txn_count, round(avg(floor_area_sqm)) AS avg_area
FROM resale_prices WHERE year >= 2023
GROUP BY town, flat_type ORDER BY town, flat_type
"""


# ---------------------------------------------------------------- lease_decay


def lease_decay(sales: DataFrame, town=None, flat_type=None, street_name=None, block=None) -> DataFrame:
    """Price by town and ten-year remaining-lease bucket; the lease is rounded before bucketing (69.6 is in 70)."""
    scoped = apply_scope(sales, town=town, flat_type=flat_type, street_name=street_name, block=block)
    bucket = (F.floor(round_half_up("remaining_lease") / 10) * 10).cast("int")
    return (
        scoped.filter(F.col("remaining_lease").isNotNull())
        .groupBy("town", bucket.alias("lease_bucket"))
        .agg(
            round_half_up(F.avg("resale_price")).alias("avg_price"),
            round_half_up(interp_median("resale_price")).alias("median_price"),
            F.count(F.lit(1)).alias("txn_count"),
        )
        .orderBy("town", F.desc("lease_bucket"))
    )


def lease_decay_job(spark: SparkSession, tables_dir: str, town=None, flat_type=None, street_name=None, block=None) -> DataFrame:
    return lease_decay(Tables(spark, tables_dir).resale_prices, town, flat_type, street_name, block)


LEASE_DECAY_SQL = """
SELECT town, CAST(floor(round(remaining_lease) / 10) * 10 AS INTEGER) AS lease_bucket,
       round(avg(resale_price)) AS avg_price,
       round(quantile_cont(resale_price, 0.5)) AS median_price,
       count(*) AS txn_count
FROM resale_prices WHERE remaining_lease IS NOT NULL
GROUP BY 1, 2 ORDER BY town, lease_bucket DESC
"""


# ------------------------------------------------------------ attribute_ranges


def attribute_ranges(sales: DataFrame) -> DataFrame:
    """Slider bounds per town and flat type: whole-number area and lease-start ranges."""
    return sales.groupBy("town", "flat_type").agg(
        round_half_even(F.min("floor_area_sqm")).cast("int").alias("min_area"),
        round_half_even(F.max("floor_area_sqm")).cast("int").alias("max_area"),
        round_half_even(F.avg("floor_area_sqm")).cast("int").alias("avg_area"),
        round_half_up(F.avg("floor_area_sqm"), 1).alias("typical_area"),
        F.min("lease_commence_date").cast("int").alias("min_year"),
        F.max("lease_commence_date").cast("int").alias("max_year"),
        round_half_up(F.avg("lease_commence_date")).cast("int").alias("avg_year"),
    )


def attribute_ranges_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return attribute_ranges(Tables(spark, tables_dir).resale_prices)


ATTRIBUTE_RANGES_SQL = """
SELECT town, flat_type,
       CAST(round_even(min(floor_area_sqm), 0) AS INTEGER) AS min_area,
       CAST(round_even(max(floor_area_sqm), 0) AS INTEGER) AS max_area,
       CAST(round_even(avg(floor_area_sqm), 0) AS INTEGER) AS avg_area,
       round(avg(floor_area_sqm), 1) AS typical_area,
       min(lease_commence_date) AS min_year,
       max(lease_commence_date) AS max_year,
       CAST(round(avg(lease_commence_date)) AS INTEGER) AS avg_year
FROM resale_prices GROUP BY town, flat_type
"""


# ------------------------------------------------------------ coverage_counts


PROXIMITY_COLUMNS = (
    "dist_mrt",
    "dist_cbd",
    "dist_primary_school",
    "dist_major_mall",
    "dist_hawker_centre",
    "hawker_count_1km",
    "dist_high_demand_primary_school",
    "high_demand_primary_count_1km",
)


def coverage_counts(sales: DataFrame) -> DataFrame:
    """How much of the sales store is located and fully enriched, in one pass."""
    enriched = F.lit(True)
    for c in PROXIMITY_COLUMNS:
        enriched = enriched & F.col(c).isNotNull()
    return sales.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).alias("located_rows"),
        F.count_if(enriched).alias("enriched_rows"),
        F.count_distinct("town").alias("towns"),
        F.max("month").alias("latest_month"),
    )


def coverage_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return coverage_counts(Tables(spark, tables_dir).resale_prices)


COVERAGE_COUNTS_SQL = """
SELECT count(*) AS total_rows,
       count(*) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL) AS located_rows,
       count(*) FILTER (WHERE dist_mrt IS NOT NULL AND dist_cbd IS NOT NULL AND dist_primary_school IS NOT NULL
                         AND dist_major_mall IS NOT NULL AND dist_hawker_centre IS NOT NULL AND hawker_count_1km IS NOT NULL
                         AND dist_high_demand_primary_school IS NOT NULL AND high_demand_primary_count_1km IS NOT NULL) AS enriched_rows,
       count(DISTINCT town) AS towns,
       max(month) AS latest_month
FROM resale_prices
"""


# ----------------------------------------------------- distinct_options, floors

OPTION_COLUMNS = ("town", "flat_model", "street_name", "block", "storey_range")


def distinct_options(sales: DataFrame, column: str | None = None, town=None, flat_type=None, street_name=None) -> DataFrame:
    """Sorted distinct non-empty values of one picker column, or of all five, within an optional scope.

    All columns come from one scan: every row gives a (column, value) pair per column, and pairs are
    made distinct in each task before they are shuffled.
    """
    if given(column) and column not in OPTION_COLUMNS:
        raise ValueError(f"column must be one of {OPTION_COLUMNS}, got {column!r}")
    scoped = apply_scope(sales, town=town, flat_type=flat_type, street_name=street_name)
    pairs = [F.struct(F.lit(c).alias("option"), F.col(c).alias("value")) for c in ([column] if given(column) else OPTION_COLUMNS)]
    found = scoped.select(F.explode(F.array(*pairs)).alias("pair")).select("pair.*")
    return found.filter(F.col("value") != "").distinct().orderBy("option", "value")


def distinct_options_job(spark: SparkSession, tables_dir: str, column: str | None = None, town=None, flat_type=None, street_name=None) -> DataFrame:
    return distinct_options(Tables(spark, tables_dir).resale_prices, column, town, flat_type, street_name)


DISTINCT_OPTIONS_SQL = """
SELECT DISTINCT option, value FROM (
  UNPIVOT (SELECT town, flat_model, street_name, block, storey_range FROM resale_prices)
  ON town, flat_model, street_name, block, storey_range INTO NAME option VALUE value
) WHERE value <> '' ORDER BY option, value
"""

STOREY_RANGE_PATTERN = r"^\s*(\d+)\s+TO\s+(\d+)\s*$"


def storey_bounds(col: str = "storey_range"):
    """(lo, hi) integers of a ``lo TO hi`` range; null when it does not parse."""
    lo = F.regexp_extract(F.col(col), STOREY_RANGE_PATTERN, 1).try_cast("int")
    hi = F.regexp_extract(F.col(col), STOREY_RANGE_PATTERN, 2).try_cast("int")
    return lo, hi


def floor_options(sales: DataFrame, town=None, flat_type=None, street_name=None, block=None) -> DataFrame:
    """Every single floor covered by the scope's storey ranges, ascending.

    Ranges are made distinct before they are expanded, so the explode works on
    a handful of ranges rather than on every sale.
    """
    scoped = apply_scope(sales, town=town, flat_type=flat_type, street_name=street_name, block=block)
    lo, hi = storey_bounds()
    ranges = scoped.select(lo.alias("lo"), hi.alias("hi")).filter(F.col("lo") <= F.col("hi")).distinct()
    return ranges.select(F.explode(F.sequence("lo", "hi")).alias("floor")).distinct().orderBy("floor")


def floor_options_job(spark: SparkSession, tables_dir: str, town=None, flat_type=None, street_name=None, block=None) -> DataFrame:
    return floor_options(Tables(spark, tables_dir).resale_prices, town, flat_type, street_name, block)


FLOOR_OPTIONS_SQL = """
WITH r AS (
  SELECT DISTINCT TRY_CAST(regexp_extract(storey_range, '^\\s*(\\d+)\\s+TO\\s+(\\d+)\\s*$', 1) AS INTEGER) AS lo,
                  TRY_CAST(regexp_extract(storey_range, '^\\s*(\\d+)\\s+TO\\s+(\\d+)\\s*$', 2) AS INTEGER) AS hi
  FROM resale_prices
)
SELECT DISTINCT CAST(unnest(range(lo, hi + 1)) AS INTEGER) AS floor FROM r WHERE lo <= hi ORDER BY floor
"""


# ------------------------------------------------------------ market_momentum


def market_momentum(sales: DataFrame) -> DataFrame:
    """Per town, latest against previous sale year in median price and volume, as a regime label."""
    yearly = sales.groupBy("town", "year").agg(
        interp_median("resale_price").alias("price"), F.count(F.lit(1)).alias("volume")
    )
    w = Window.partitionBy("town").orderBy(F.desc("year"))
    last2 = yearly.withColumn("rn", F.row_number().over(w)).filter(F.col("rn") <= 2)
    pair = last2.groupBy("town").agg(
        F.max(F.when(F.col("rn") == 1, F.col("year"))).alias("latest_year"),
        F.max(F.when(F.col("rn") == 2, F.col("year"))).alias("previous_year"),
        F.max(F.when(F.col("rn") == 1, F.col("price"))).alias("p1"),
        F.max(F.when(F.col("rn") == 2, F.col("price"))).alias("p0"),
        F.max(F.when(F.col("rn") == 1, F.col("volume"))).alias("v1"),
        F.max(F.when(F.col("rn") == 2, F.col("volume"))).alias("v0"),
    ).filter(F.col("previous_year").isNotNull())

    def pct(new, old):
        return F.coalesce(F.try_divide((F.col(new) - F.col(old)) * 100.0, F.when(F.col(old) != 0, F.col(old))), F.lit(0.0))

    out = pair.select(
        "town", "latest_year", "previous_year",
        pct("p1", "p0").alias("price_change_pct"),
        pct("v1", "v0").alias("volume_change_pct"),
    )
    pdir = F.when(F.col("price_change_pct") > 1, "rising").when(F.col("price_change_pct") < -1, "falling").otherwise("stable")
    vdir = F.when(F.col("volume_change_pct") > 1, "rising").when(F.col("volume_change_pct") < -1, "dropping").otherwise("stable")
    out = out.withColumn("price_direction", pdir).withColumn("volume_direction", vdir)
    p, v = F.col("price_direction"), F.col("volume_direction")
    regime = (
        F.when((p == "rising") & v.isin("stable", "dropping"), "tightening")
        .when((p == "falling") & (v == "dropping"), "cooling")
        .when((p == "rising") & (v == "rising"), "strengthening")
        .when((p == "falling") & (v == "rising"), "bargaining")
        .otherwise("mixed")
    )
    return out.withColumn("regime", regime)


def market_momentum_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market_momentum(Tables(spark, tables_dir).resale_prices)


MARKET_MOMENTUM_SQL = """
WITH y AS (
  SELECT town, year, quantile_cont(resale_price, 0.5) AS price, count(*) AS volume
  FROM resale_prices GROUP BY town, year
), r AS (
  SELECT *, row_number() OVER (PARTITION BY town ORDER BY year DESC) AS rn FROM y
), p AS (
  SELECT a.town, a.year AS latest_year, b.year AS previous_year,
         CASE WHEN b.price = 0 THEN 0.0 ELSE (a.price - b.price) * 100.0 / b.price END AS price_change_pct,
         CASE WHEN b.volume = 0 THEN 0.0 ELSE (a.volume - b.volume) * 100.0 / b.volume END AS volume_change_pct
  FROM r a JOIN r b ON a.town = b.town AND a.rn = 1 AND b.rn = 2
), d AS (
  SELECT *,
    CASE WHEN price_change_pct > 1 THEN 'rising' WHEN price_change_pct < -1 THEN 'falling' ELSE 'stable' END AS price_direction,
    CASE WHEN volume_change_pct > 1 THEN 'rising' WHEN volume_change_pct < -1 THEN 'dropping' ELSE 'stable' END AS volume_direction
  FROM p
)
SELECT *,
  CASE WHEN price_direction = 'rising' AND volume_direction IN ('stable', 'dropping') THEN 'tightening'
       WHEN price_direction = 'falling' AND volume_direction = 'dropping' THEN 'cooling'
       WHEN price_direction = 'rising' AND volume_direction = 'rising' THEN 'strengthening'
       WHEN price_direction = 'falling' AND volume_direction = 'rising' THEN 'bargaining'
       ELSE 'mixed' END AS regime
FROM d
"""


# ------------------------------------------------------------- series_summary


def series_summary(sales: DataFrame) -> DataFrame:
    """Per town: first, last, change, peak and trough of the yearly median price series."""
    yearly = sales.groupBy("town", "year").agg(
        interp_median("resale_price").alias("value"), F.count(F.lit(1)).alias("sales")
    )
    out = yearly.groupBy("town").agg(
        F.min("year").alias("first_year"),
        F.min_by("value", "year").alias("first_value"),
        F.max("year").alias("last_year"),
        F.max_by("value", "year").alias("last_value"),
        F.sum("sales").alias("total_sales"),
        F.max_by("year", F.struct(F.col("value"), -F.col("year"))).alias("peak_year"),
        F.max("value").alias("peak_value"),
        F.min_by("year", F.struct(F.col("value"), F.col("year"))).alias("trough_year"),
        F.min("value").alias("trough_value"),
    )
    change = F.col("last_value") - F.col("first_value")
    return out.select(
        "town", "first_year", "first_value", "last_year", "last_value",
        change.alias("change"),
        F.try_divide(change * 100.0, F.when(F.col("first_value") != 0, F.col("first_value"))).alias("change_pct"),
        F.col("total_sales").cast("long").alias("total_sales"),
        "peak_year", "peak_value", "trough_year", "trough_value",
    )


def series_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series_summary(Tables(spark, tables_dir).resale_prices)


SERIES_SUMMARY_SQL = """
WITH y AS (
  SELECT town, year, quantile_cont(resale_price, 0.5) AS value, count(*) AS sales
  FROM resale_prices GROUP BY town, year
)
SELECT town,
       min(year) AS first_year, arg_min(value, year) AS first_value,
       max(year) AS last_year, arg_max(value, year) AS last_value,
       arg_max(value, year) - arg_min(value, year) AS change,
       CASE WHEN arg_min(value, year) = 0 THEN NULL
            ELSE (arg_max(value, year) - arg_min(value, year)) * 100.0 / arg_min(value, year) END AS change_pct,
       CAST(sum(sales) AS BIGINT) AS total_sales,
       arg_max(year, (value, -year)) AS peak_year, max(value) AS peak_value,
       arg_min(year, (value, year)) AS trough_year, min(value) AS trough_value
FROM y GROUP BY town
"""


# ---------------------------------------------------------- category_extremes


def category_extremes(sales: DataFrame, since_year: int = RECENT_YEAR) -> DataFrame:
    """Per town: dearest and cheapest flat type by mean price, their spread, and the three most traded types."""
    seg = sales.filter(F.col("year") >= F.lit(since_year)).groupBy("town", "flat_type").agg(
        F.avg("resale_price").alias("avg"), F.count(F.lit(1)).alias("cnt")
    )
    out = seg.groupBy("town").agg(
        F.min_by("flat_type", F.struct(-F.col("avg"), F.col("flat_type"))).alias("dearest_type"),
        F.max("avg").alias("dearest_avg"),
        F.min_by("flat_type", F.struct(F.col("avg"), F.col("flat_type"))).alias("cheapest_type"),
        F.min("avg").alias("cheapest_avg"),
        F.array_sort(F.collect_list(F.struct((-F.col("cnt")).alias("k"), F.col("flat_type").alias("t")))).alias("ranked"),
    )
    return out.select(
        "town", "dearest_type", "dearest_avg", "cheapest_type", "cheapest_avg",
        (F.col("dearest_avg") - F.col("cheapest_avg")).alias("spread"),
        F.slice(F.transform("ranked", lambda x: x["t"]), 1, 3).alias("top_traded"),
    )


def category_extremes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return category_extremes(Tables(spark, tables_dir).resale_prices)


# ----------------------------------------------------------- town_price_bands


def town_price_bands(sales: DataFrame, method: str = "rank") -> DataFrame:
    """Towns in five bands by mean price, without the price.

    ``method='rank'`` uses ``floor(i / n * 5) + 1`` on the zero-based rank;
    ``method='ntile'`` uses SQL NTILE(5). The ordering window runs over the
    per-town aggregate (one row per town), never over sales.
    """
    per_town = sales.groupBy("town").agg(F.avg("resale_price").alias("avg"), F.count(F.lit(1)).alias("txn_count"))
    order = Window.orderBy("avg", "town")
    if method == "ntile":
        band = F.ntile(5).over(order)
    elif method == "rank":
        n = F.count(F.lit(1)).over(Window.partitionBy())
        band = (F.floor((F.row_number().over(order) - 1) / n * 5) + 1).cast("int")
    else:
        raise ValueError("method must be 'rank' or 'ntile'")
    return per_town.select("town", band.alias("band"), "txn_count")


def town_price_bands_job(spark: SparkSession, tables_dir: str, method: str = "rank") -> DataFrame:
    return town_price_bands(Tables(spark, tables_dir).resale_prices, method)


TOWN_PRICE_BANDS_SQL = """
WITH t AS (SELECT town, avg(resale_price) AS a, count(*) AS txn_count FROM resale_prices GROUP BY town)
SELECT town,
       CAST(floor((row_number() OVER (ORDER BY a, town) - 1) / (count(*) OVER ()) * 5) + 1 AS INTEGER) AS band,
       txn_count
FROM t
"""


# ------------------------------------------------------------ top_type_trend


def top_type_trend(sales: DataFrame, k: int = 5) -> DataFrame:
    """Yearly median price of the ``k`` most traded flat types (ties by name)."""
    top = sales.groupBy("flat_type").count().orderBy(F.desc("count"), "flat_type").limit(k).select("flat_type")
    chosen = sales.join(F.broadcast(top), "flat_type", "left_semi")
    return chosen.groupBy("flat_type", "year").agg(interp_median("resale_price").alias("median_price"))


def top_type_trend_job(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    return top_type_trend(Tables(spark, tables_dir).resale_prices, k)


TOP_TYPE_TREND_SQL = """
WITH top AS (SELECT flat_type FROM resale_prices GROUP BY flat_type ORDER BY count(*) DESC, flat_type LIMIT 5)
SELECT flat_type, year, quantile_cont(resale_price, 0.5) AS median_price
FROM resale_prices WHERE flat_type IN (SELECT flat_type FROM top)
GROUP BY flat_type, year
"""
