"""Profiles of the sales store: gaps, spread and shape of its columns, and how they move together."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from resalekit.sources.tables import Tables

NUMERIC = ["resale_price", "floor_area_sqm", "storey_midpoint", "remaining_lease", "lease_commence_date"]
DISTANCES = ["dist_mrt", "dist_cbd", "dist_primary_school", "dist_major_mall", "dist_hawker_centre", "dist_high_demand_primary_school"]
CORRELATED = [*NUMERIC, "year", *DISTANCES[:5], "hawker_count_1km", DISTANCES[5], "high_demand_primary_count_1km"]


def recent_transactions(sales: DataFrame, town: str | None = None, min_year: int | None = None, limit: int = 500) -> DataFrame:
    """The newest located sales, at most ``limit`` (1 to 10,000), for one town or all, from ``min_year`` on."""
    rows = sales.where("latitude is not null")
    if town is not None:
        rows = rows.where(F.col("town") == town.strip().upper())
    if min_year is not None:
        rows = rows.where(F.col("year") >= min_year)
    columns = ["txn_id", "month", "town", "flat_type", "block", "street_name", "storey_range", "floor_area_sqm", "flat_model", "resale_price", "latitude", "longitude"]
    return rows.select(columns).orderBy(F.desc("month"), F.desc("txn_id")).limit(max(1, min(10_000, limit)))


def _unfolded(one_row: DataFrame) -> DataFrame:
    """The structs that the columns of a one-row table hold, as rows."""
    return one_row.select(F.explode(F.array(*one_row.columns)).alias("x")).select("x.*")


def missing_profile(sales: DataFrame) -> DataFrame:
    """Null count and percentage of each column that has nulls, the emptiest first."""
    rows = _unfolded(sales.agg(*[F.struct(F.lit(c).alias("column_name"), F.count_if(F.col(c).isNull()).alias("null_count"), F.count("*").alias("n")).alias(f"c{i}") for i, c in enumerate(sales.columns)]))
    found = rows.where("null_count > 0").select("column_name", "null_count", (F.col("null_count") / F.col("n") * 100).alias("pct_missing"))
    return found.orderBy(F.desc("pct_missing"), "column_name")


def describe_columns(sales: DataFrame) -> DataFrame:
    """Count, mean, sample deviation, minimum, quartiles and maximum of the numeric columns, in one pass."""

    def summary(i: int, c: str):
        x = F.col(c).cast("double")
        quartile = lambda p, name: F.percentile(x, p).alias(name)
        deviation = F.when(F.count(x) > 1, F.stddev_samp(x)).alias("std")
        return F.struct(F.lit(c).alias("column_name"), F.count(x).alias("count"), F.avg(x).alias("mean"), deviation, F.min(x).alias("min"), quartile(0.25, "p25"), quartile(0.5, "p50"), quartile(0.75, "p75"), F.max(x).alias("max")).alias(f"c{i}")

    return _unfolded(sales.agg(*[summary(i, c) for i, c in enumerate(NUMERIC + DISTANCES)]))


def skew_profile(sales: DataFrame) -> DataFrame:
    """Population skewness of the numeric columns as they are and after ln(1 + x); null for constant columns."""

    def skew(x):
        return F.when(F.min(x) < F.max(x), F.skewness(x))

    def summary(i: int, c: str):
        x = F.col(c).cast("double")
        return F.struct(F.lit(c).alias("column_name"), skew(x).alias("skew"), skew(F.when(x > -1, F.log1p(x))).alias("skew_log1p")).alias(f"c{i}")

    return _unfolded(sales.agg(*[summary(i, c) for i, c in enumerate(NUMERIC + DISTANCES)]))


def correlation_matrix(sales: DataFrame) -> DataFrame:
    """Pearson correlation of each ordered pair of numeric columns over rows that have them all."""
    full = sales.select(*[F.col(c).cast("double").alias(c) for c in CORRELATED]).dropna()
    pairs = [(a, b) for i, a in enumerate(CORRELATED) for b in CORRELATED[i:]]

    def one(i: int, a: str, b: str):
        varied = (F.min(a) < F.max(a)) & (F.min(b) < F.max(b))
        return F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.when(varied, F.lit(1.0) if a == b else F.corr(a, b)).alias("corr")).alias(f"c{i}")

    half = _unfolded(full.agg(*[one(i, a, b) for i, (a, b) in enumerate(pairs)]))
    both = F.when(F.col("a") == F.col("b"), F.array(F.struct("a", "b"))).otherwise(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
    return half.select(F.explode(both).alias("x"), "corr").select(F.col("x.a").alias("col_a"), F.col("x.b").alias("col_b"), "corr")


def price_histogram(sales: DataFrame, bins: int = 80) -> DataFrame:
    """Prices in ``bins`` equal widths from the lowest to the highest, empty ones included."""
    low, high, total = sales.agg(F.min("resale_price"), F.max("resale_price"), F.count("resale_price")).first()
    if not total:
        return sales.sparkSession.createDataFrame([], "bin int, bin_lo double, bin_hi double, count long, density double")
    width = (high - low) / bins
    start = lambda i: F.lit(low) + (i - 1) * F.lit(width)
    guess = F.least(F.floor((F.col("resale_price") - low) / (width or 1)) + 1, F.lit(bins))
    place = F.col("bin") - (F.col("resale_price") < start(F.col("bin"))).cast("int") + ((F.col("resale_price") >= start(F.col("bin") + 1)) & (F.col("bin") < bins)).cast("int") * (1 if width else 0)
    counts = sales.where("resale_price is not null").select("resale_price", guess.alias("bin")).groupBy(place.cast("int").alias("bin")).agg(F.count("*").alias("count"))
    every = sales.sparkSession.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    filled = every.join(counts, "bin", "left").withColumn("count", F.coalesce("count", F.lit(0)).cast("long"))
    end = F.when(F.col("bin") == bins, F.lit(high)).otherwise(start(F.col("bin") + 1))
    density = F.col("count") / F.lit(total * width) if width else F.lit(None).cast("double")
    return filled.select("bin", start(F.col("bin")).alias("bin_lo"), end.alias("bin_hi"), "count", density.alias("density"))


def price_density(sales: DataFrame, points: int = 200) -> DataFrame:
    """Gaussian kernel density of ln(1 + price) at evenly spaced points, from counts of distinct prices."""
    value = F.log1p(F.col("resale_price"))
    n, low, high, deviation = sales.agg(F.count("resale_price"), F.min(value), F.max(value), F.stddev_samp(value)).first()
    if not n or not deviation:
        return sales.sparkSession.createDataFrame([], "point int, x double, density double")
    h, step = deviation * n**-0.2, (high - low) / (points - 1)
    prices = sales.where("resale_price is not null").groupBy(value.alias("v")).agg(F.count("*").alias("n"))
    at = prices.select("v", "n", F.explode(F.sequence(F.lit(1), F.lit(points))).alias("point")).withColumn("x", F.lit(low) + (F.col("point") - 1) * F.lit(step))
    kernel = F.exp(-F.pow((F.col("x") - F.col("v")) / h, F.lit(2)) / 2)
    return at.groupBy("point", "x").agg((F.sum(F.col("n") * kernel) / (n * h * math.sqrt(2 * math.pi))).alias("density"))


def _grain(name: str):
    return {
        "quarter": lambda: F.concat(F.substring("month", 1, 4), F.lit("-Q"), F.ceil(F.substring("month", 6, 2).cast("int") / 3).cast("string")),
        "year": lambda: F.col("year").cast("string"),
        "town": lambda: F.col("town"),
        "storey": lambda: F.col("storey_midpoint").cast("string"),
        "lease": lambda: (F.bround(F.col("remaining_lease") / 5) * 5).cast("long").cast("string"),
    }[name]()


def median_profile(sales: DataFrame, grains: tuple[str, ...] = ("quarter", "year", "town", "storey", "lease")) -> DataFrame:
    """Median price and number of sales per value of each grain; rows without the value are left out."""
    keys = F.explode(F.array(*[F.struct(F.lit(g).alias("grain"), _grain(g).alias("group_value")) for g in grains])).alias("k")
    rows = sales.select("resale_price", keys).select("k.*", "resale_price").where("group_value is not null")
    return rows.groupBy("grain", "group_value").agg(F.median("resale_price").alias("median_price"), F.count("*").alias("count"))


def box_stats(sales: DataFrame) -> DataFrame:
    """Quartiles, fences, whiskers and number of outliers of the price per flat type and per flat model."""
    keys = F.explode(F.array(*[F.struct(F.lit(c).alias("by"), F.col(c).alias("group_value")) for c in ("flat_type", "flat_model")])).alias("k")
    rows = sales.where("resale_price is not null").select(keys, "resale_price").groupBy("k.by", "k.group_value", "resale_price").agg(F.count("*").alias("n"))
    boxes = rows.groupBy("by", "group_value").agg(F.percentile("resale_price", [0.25, 0.5, 0.75], F.col("n")).alias("q"))
    boxes = boxes.select("by", "group_value", *[F.col("q")[i].alias(name) for i, name in enumerate(("q1", "median", "q3"))])
    reach = 1.5 * (F.col("q3") - F.col("q1"))
    boxes = boxes.withColumns({"lower_fence": F.col("q1") - reach, "upper_fence": F.col("q3") + reach})
    inside = F.col("resale_price").between(F.col("lower_fence"), F.col("upper_fence"))
    left = boxes.withColumnsRenamed({"by": "b", "group_value": "g"})
    joined = rows.join(left, (F.col("by") == F.col("b")) & F.col("group_value").eqNullSafe(F.col("g")))
    kept = ["by", "group_value", "q1", "median", "q3", "lower_fence", "upper_fence"]
    price = F.when(inside, F.col("resale_price"))
    return joined.groupBy(kept).agg(F.min(price).alias("whisker_lo"), F.max(price).alias("whisker_hi"), F.coalesce(F.sum(F.when(~inside, F.col("n"))), F.lit(0)).cast("long").alias("outliers"))


def flat_type_mix(sales: DataFrame) -> DataFrame:
    """Percentage of each flat type among a year's sales, 0 for types it lacks."""
    wide = sales.groupBy("year").pivot("flat_type").count().na.fill(0)
    types = [c for c in wide.columns if c != "year"]
    total = sum((F.col(f"`{c}`") for c in types), F.lit(0))
    shares = wide.select("year", *[(F.col(f"`{c}`") / total * 100).alias(c) for c in types])
    return shares.unpivot("year", [F.col(f"`{c}`") for c in types], "flat_type", "share_pct")


def recent_transactions_job(spark: SparkSession, tables_dir: str, town: str | None = None, min_year: int | None = None, limit: int = 500) -> DataFrame:
    return recent_transactions(Tables(spark, tables_dir).resale_prices, town, min_year, limit)


def missing_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return missing_profile(Tables(spark, tables_dir).resale_prices)


def describe_columns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return describe_columns(Tables(spark, tables_dir).resale_prices)


def skew_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return skew_profile(Tables(spark, tables_dir).resale_prices)


def correlation_matrix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return correlation_matrix(Tables(spark, tables_dir).resale_prices)


def price_histogram_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return price_histogram(Tables(spark, tables_dir).resale_prices)


def price_density_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return price_density(Tables(spark, tables_dir).resale_prices)


def median_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return median_profile(Tables(spark, tables_dir).resale_prices)


def box_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return box_stats(Tables(spark, tables_dir).resale_prices)


def flat_type_mix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flat_type_mix(Tables(spark, tables_dir).resale_prices)
