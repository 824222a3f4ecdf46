"""Time-aware model features built from the sales store.

Every windowed feature is computed on an aggregate first (one row per group
and month or year) and joined back to the sales, so windows never run over
sale rows grouped by a hot key. The expanding target encoding, which is an
ordered running mean over all training rows, is split into a small table of
chunk totals plus running sums inside each bounded chunk.

Operators that value every sale return its id and the values. Given ``onto``,
rows with the columns of the sales, they return those rows with the values
added, so that several can follow each other without joining on the id.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from resalekit.functions import interp_median, parse_number
from resalekit.sources.tables import Tables

MIN_TRAINING_YEAR = 2015
TEST_MONTHS = 3
VALIDATION_MONTHS = 3
CHUNK_BITS = 16

# Flat type ordinals used as a numeric feature.
FLAT_TYPE_ORDINALS = {
    "1 Room": 1,
    "2 Room": 2,
    "3 Room": 3,
    "4 Room": 4,
    "5 Room": 5,
    "Executive": 6,
    "Multi-Generation": 7,
}


def log_price(col: str = "resale_price"):
    return F.log1p(F.col(col))


def year_month(y="year", m="month_num"):
    return F.col(y) * 100 + F.col(m)


def month_index(y="year", m="month_num"):
    """Months since year 0, for month arithmetic."""
    return F.col(y) * 12 + F.col(m) - 1


# ---------------------------------------------------------------- rates


def daily_rates(rate_lines: DataFrame, preamble: int = 6, rate_header: str = "3 month") -> DataFrame:
    """``line_no``, ``day`` and ``rate`` of every line after the preamble whose date and rate parse.

    Lines are CSV with a header; date and rate are found by the names 'date' and ``rate_header`` in it.
    Only the header line is read on the driver.
    """
    body = rate_lines.filter(F.col("line_no") > preamble)
    header_row = body.orderBy("line_no").select("line").first()
    headers = [h.strip().lower() for h in (header_row["line"] if header_row else "").split(",")]
    place = lambda name, default: next((i for i, h in enumerate(headers) if name.lower() in h), default)
    fields = F.split(F.col("line"), ",")
    day = F.try_to_timestamp(F.trim(F.get(fields, place("date", 0))), F.lit("dd MMM yyyy"))
    rate = parse_number(F.get(fields, place(rate_header, 2)))
    return body.select("line_no", day.alias("day"), rate.alias("rate")).filter(F.col("day").isNotNull() & F.col("rate").isNotNull())


def rate_history_load(rate_lines: DataFrame, preamble: int = 6, rate_header: str = "3 month") -> DataFrame:
    """Monthly mean 3-month rate and its change over the third previous observed month.

    The monthly table is small and ordered by a global window.
    """
    daily = daily_rates(rate_lines, preamble, rate_header)
    monthly = daily.groupBy(F.date_format("day", "yyyy-MM").alias("month")).agg(F.avg("rate").alias("sora_3m"))
    w = Window.orderBy("month")
    return monthly.select(
        "month", "sora_3m", (F.col("sora_3m") - F.lag("sora_3m", 3).over(w)).alias("sora_3m_change_3m")
    ).orderBy("month")


def _handed_on(onto: DataFrame | None) -> list[str]:
    return ["txn_id"] if onto is None else onto.columns


def sale_rate_features(sales: DataFrame, monthly: DataFrame, onto: DataFrame | None = None) -> DataFrame:
    """Each sale's monthly rate and three-row change; a missing rate gets the sale-weighted median."""
    joined = sales.select("txn_id", "month").join(F.broadcast(monthly), "month", "left")
    fill = joined.agg(interp_median("sora_3m")).scalar()
    valued = joined if onto is None else onto.join(F.broadcast(monthly), "month", "left")
    return valued.select(
        *_handed_on(onto),
        F.coalesce(F.col("sora_3m"), fill, F.lit(0.0)).alias("sora_3m"),
        F.coalesce(F.col("sora_3m_change_3m"), F.lit(0.0)).alias("sora_3m_change_3m"),
    )


# --------------------------------------------------------------- splits


class TooFewMonths(ValueError):
    """Raised when the training rows span too few distinct months to split."""


def training_rows(sales: DataFrame, min_year: int = MIN_TRAINING_YEAR) -> DataFrame:
    return sales.filter((F.col("year") >= F.lit(min_year)) & F.col("resale_price").isNotNull())


def temporal_split(sales: DataFrame, test_months: int = TEST_MONTHS, val_months: int = VALIDATION_MONTHS,
                   min_year: int = MIN_TRAINING_YEAR) -> DataFrame:
    """Training rows with ``split``: the last distinct months are test, the ones before validation.

    Distinct months form a small table ranked by a global window and joined
    back by broadcast; it is bounded by the calendar, not by the sales.
    """
    rows = training_rows(sales, min_year)
    months = rows.select("year", "month_num").distinct()
    ranked = months.withColumn("_r", F.row_number().over(Window.orderBy(F.desc("year"), F.desc("month_num"))))
    n = months.count()
    if n < test_months + val_months + 1:
        raise TooFewMonths(f"need at least {test_months + val_months + 1} distinct months, found {n}")
    split = F.when(F.col("_r") <= test_months, "test").when(F.col("_r") <= test_months + val_months, "validation").otherwise("train")
    labels = ranked.select("year", "month_num", split.alias("split"))
    return rows.join(F.broadcast(labels), ["year", "month_num"])


def temporal_split_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return temporal_split(Tables(spark, tables_dir).resale_prices).select("txn_id", "split")


TEMPORAL_SPLIT_SQL = """
WITH r AS (SELECT * FROM resale_prices WHERE year >= 2015 AND resale_price IS NOT NULL),
m AS (SELECT year, month_num, row_number() OVER (ORDER BY year DESC, month_num DESC) AS rn
      FROM (SELECT DISTINCT year, month_num FROM r))
SELECT txn_id, CASE WHEN rn <= 3 THEN 'test' WHEN rn <= 6 THEN 'validation' ELSE 'train' END AS split
FROM r JOIN m USING (year, month_num)
"""


# ----------------------------------------------------- lagged appreciation


def segment_lagged_growth(sales: DataFrame, holdback_months: int = 6, onto: DataFrame | None = None) -> DataFrame:
    """Per sale: its segment's lagged yearly growth and five-year growth rate, excluding the latest months."""
    latest = sales.agg(F.max(month_index())).scalar()
    cutoff = latest - F.lit(holdback_months)
    latest_year = F.floor(latest / 12)
    eligible = sales.filter(month_index() <= cutoff)
    means = eligible.groupBy("town", "flat_type", "year").agg(F.avg("resale_price").alias("mean"))
    segments = means.select("town", "flat_type").distinct()
    has_latest = means.filter(F.col("year") == latest_year).limit(1).count() > 0
    if not has_latest:
        placeholder = segments.select("town", "flat_type", latest_year.cast("int").alias("year"), F.lit(None).cast("double").alias("mean"))
        means = means.unionByName(placeholder)
    w = Window.partitionBy("town", "flat_type").orderBy("year")
    p1, p2, p6 = F.lag("mean", 1).over(w), F.lag("mean", 2).over(w), F.lag("mean", 6).over(w)
    lagged = means.select("town", "flat_type", "year", p1.alias("p1"), p2.alias("p2"), p6.alias("p6"))
    yoy = F.when(F.col("p2") > 0, (F.col("p1") - F.col("p2")) / F.col("p2"))
    cagr = F.when((F.col("p1") > 0) & (F.col("p6") > 0), F.pow(F.col("p1") / F.col("p6"), 0.2) - 1)
    growth = lagged.select(
        "town", "flat_type", "year",
        F.coalesce(yoy, F.lit(0.0)).alias("town_yoy_appreciation_lag1"),
        F.coalesce(cagr, F.lit(0.0)).alias("town_5yr_cagr_lag1"),
    )
    valued = sales.select("txn_id", "town", "flat_type", "year") if onto is None else onto
    out = valued.join(F.broadcast(growth), ["town", "flat_type", "year"], "left")
    return out.select(
        *_handed_on(onto),
        F.coalesce("town_yoy_appreciation_lag1", F.lit(0.0)).alias("town_yoy_appreciation_lag1"),
        F.coalesce("town_5yr_cagr_lag1", F.lit(0.0)).alias("town_5yr_cagr_lag1"),
    )


def segment_lagged_growth_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segment_lagged_growth(Tables(spark, tables_dir).resale_prices)


# -------------------------------------------------------- rolling medians

ROLLING_COLUMNS = (
    "town_flattype_median_1m", "town_flattype_median_3m", "town_flattype_median_6m",
    "town_flattype_psf_1m", "town_flattype_psf_3m", "town_median_3m", "town_txn_volume_3m",
    "price_momentum_3m", "psf_change_1m_vs_3m", "national_median_psf_1m", "national_median_psf_3m",
)


def _prev_median(col: str, keys, k: int):
    w = Window.partitionBy(*keys).orderBy("year", "month_num").rowsBetween(-k, -1)
    return F.coalesce(F.percentile(F.col(col), F.lit(0.5)).over(w), F.lit(0.0))


def rolling_market_medians(sales: DataFrame, min_year: int = MIN_TRAINING_YEAR, onto: DataFrame | None = None) -> DataFrame:
    """Per sale: medians of the previous k observed monthly medians of its segment, town and nation.

    Monthly medians are aggregated first; the bounded row frames then run
    over at most one row per group and month, few enough to broadcast.
    """
    rows = sales.filter(F.col("year") >= F.lit(min_year))
    psf = F.try_divide(F.col("resale_price"), F.when(F.col("floor_area_sqm") != 0, F.col("floor_area_sqm")))
    seg_keys, town_keys = ["town", "flat_type"], ["town"]
    seg = rows.groupBy(*seg_keys, "year", "month_num").agg(
        interp_median("resale_price").alias("m_price"), interp_median(psf).alias("m_psf")
    ).select(
        *seg_keys, "year", "month_num",
        _prev_median("m_price", seg_keys, 1).alias("town_flattype_median_1m"),
        _prev_median("m_price", seg_keys, 3).alias("town_flattype_median_3m"),
        _prev_median("m_price", seg_keys, 6).alias("town_flattype_median_6m"),
        _prev_median("m_psf", seg_keys, 1).alias("town_flattype_psf_1m"),
        _prev_median("m_psf", seg_keys, 3).alias("town_flattype_psf_3m"),
    )
    vol_w = Window.partitionBy("town").orderBy("year", "month_num").rowsBetween(-3, -1)
    town = rows.groupBy("town", "year", "month_num").agg(
        interp_median("resale_price").alias("m_price"), F.count(F.lit(1)).alias("n")
    ).select(
        "town", "year", "month_num",
        _prev_median("m_price", town_keys, 3).alias("town_median_3m"),
        F.coalesce(F.sum("n").over(vol_w), F.lit(0)).cast("long").alias("town_txn_volume_3m"),
    )
    nat = rows.groupBy("year", "month_num").agg(interp_median(psf).alias("m_psf")).select(
        "year", "month_num",
        _prev_median("m_psf", [], 1).alias("national_median_psf_1m"),
        _prev_median("m_psf", [], 3).alias("national_median_psf_3m"),
    )
    out = (
        (rows.select("txn_id", *seg_keys, "year", "month_num") if onto is None else onto)
        .join(F.broadcast(seg), seg_keys + ["year", "month_num"], "left")
        .join(F.broadcast(town), ["town", "year", "month_num"], "left")
        .join(F.broadcast(nat), ["year", "month_num"], "left")
    )
    momentum = F.coalesce(F.try_divide(F.col("town_flattype_median_3m") - F.col("town_flattype_median_6m"),
                                       F.when(F.col("town_flattype_median_6m") != 0, F.col("town_flattype_median_6m"))), F.lit(0.0))
    psf_change = F.coalesce(F.try_divide(F.col("town_flattype_psf_1m") - F.col("town_flattype_psf_3m"),
                                         F.when(F.col("town_flattype_psf_3m") != 0, F.col("town_flattype_psf_3m"))), F.lit(0.0))
    return out.select(
        *_handed_on(onto), "town_flattype_median_1m", "town_flattype_median_3m", "town_flattype_median_6m",
        "town_flattype_psf_1m", "town_flattype_psf_3m", "town_median_3m", "town_txn_volume_3m",
        momentum.alias("price_momentum_3m"), psf_change.alias("psf_change_1m_vs_3m"),
        "national_median_psf_1m", "national_median_psf_3m",
    )


def rolling_market_medians_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rolling_market_medians(Tables(spark, tables_dir).resale_prices)


# ------------------------------------------------------ target encodings


def with_earlier_sums(rows: DataFrame, value: str, groups: dict[str, list[str]]) -> DataFrame:
    """``rows`` with ``<name>_s`` and ``<name>_n`` for each of ``groups``: the sum and count of ``value`` over
    strictly earlier rows (order year, month_num, txn_id) that are equal in the group's columns.

    Rows are cut into chunks of at most 2**16 consecutive ids within a month.
    A running sum inside each chunk plus the totals of all earlier chunks
    (a small table, windowed per group) gives the prefix without ever sorting a
    whole group in one task. All groups share one shuffle of the rows, by chunk:
    a chunk's totals come as a map from the group's values.
    """
    order = ["year", "month_num", "_chunk"]
    out = rows.withColumn("_chunk", F.shiftright(F.col("txn_id"), CHUNK_BITS))
    chunks = out.select(*{c: None for keys in groups.values() for c in keys}, *order, F.col(value).alias("_v"))
    before = None
    for name, keys in groups.items():
        totals = chunks.groupBy(*keys, *order).agg(F.sum("_v").alias("_cs"), F.count(F.lit(1)).alias("_cn"))
        wc = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
        sums = F.struct(F.coalesce(F.sum("_cs").over(wc), F.lit(0.0)).alias("s"), F.coalesce(F.sum("_cn").over(wc), F.lit(0)).alias("n"))
        totals = totals.select(*order, F.lit(name).alias("_group"), _group_key(keys).alias("_key"), sums.alias("_sums"))
        before = totals if before is None else before.unionByName(totals)
    entry = F.struct(F.struct("_group", "_key").alias("key"), F.col("_sums").alias("value"))
    before = before.groupBy(*order).agg(F.map_from_entries(F.collect_list(entry)).alias("_before"))
    out = out.join(before, order)
    for name, keys in groups.items():
        wr = Window.partitionBy(*order, *keys).orderBy("txn_id").rowsBetween(Window.unboundedPreceding, -1)
        earlier = F.col("_before")[F.struct(F.lit(name).alias("_group"), _group_key(keys).alias("_key"))]
        out = out.withColumns({
            f"{name}_s": F.coalesce(F.sum(value).over(wr), F.lit(0.0)) + earlier["s"],
            f"{name}_n": F.coalesce(F.count(value).over(wr), F.lit(0)) + earlier["n"],
        })
    return out.drop("_chunk", "_before")


def _group_key(keys: list[str]):
    return F.array(*[F.col(c).cast("string") for c in keys]).cast("array<string>")


def expanding_target_encode(train: DataFrame, cols=("town", "flat_model"), onto: DataFrame | None = None) -> DataFrame:
    """Leak-free encodings: mean target of strictly earlier rows of the category, else of all
    earlier rows, else the training mean. Target is ``ln(1 + resale_price)``."""
    overall = train.agg(F.avg(log_price())).scalar()
    rows = train.select("txn_id", *cols, "year", "month_num", "resale_price") if onto is None else onto
    out = with_earlier_sums(rows.withColumn("_target", log_price()), "_target", {"_all": [], **{f"_{c}": [c] for c in cols}})
    mean = lambda name: F.when(F.col(f"{name}_n") > 0, F.col(f"{name}_s") / F.col(f"{name}_n"))
    return out.select(*_handed_on(onto), *[F.coalesce(mean(f"_{c}"), mean("_all"), overall).alias(f"{c}_enc") for c in cols])


def expanding_target_encoding_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    split = temporal_split(Tables(spark, tables_dir).resale_prices)
    return expanding_target_encode(split.filter(F.col("split") == "train"))


def snapshot_target_encode(held_out: DataFrame, train: DataFrame, cols=("town", "flat_model"), onto: DataFrame | None = None) -> DataFrame:
    """Held-out rows encoded by the training mean target of their category, else the training mean."""
    t = train.withColumn("_target", log_price())
    overall = t.agg(F.avg("_target")).scalar()
    out = held_out.select("txn_id", "split", *cols) if onto is None else onto
    handed_on = ["txn_id", "split"] if onto is None else onto.columns
    for c in cols:
        means = t.groupBy(F.col(c).alias(f"_{c}")).agg(F.avg("_target").alias(f"{c}_mean"))
        out = out.join(F.broadcast(means), F.col(c).eqNullSafe(F.col(f"_{c}")), "left").drop(f"_{c}")
    return out.select(*handed_on, *[F.coalesce(f"{c}_mean", overall).alias(f"{c}_enc") for c in cols])


def snapshot_target_encoding_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    split = temporal_split(Tables(spark, tables_dir).resale_prices)
    return snapshot_target_encode(split.filter(F.col("split") != "train"), split.filter(F.col("split") == "train"))


_SPLIT_ROWS_SQL = TEMPORAL_SPLIT_SQL.replace("SELECT txn_id, CASE", "SELECT r.*, CASE")

SNAPSHOT_TARGET_ENCODING_SQL = "WITH s AS (" + _SPLIT_ROWS_SQL + """),
tr AS (SELECT *, ln(1 + resale_price) AS t FROM s WHERE split = 'train'),
tm AS (SELECT town, avg(t) AS m FROM tr GROUP BY town),
fm AS (SELECT flat_model, avg(t) AS m FROM tr GROUP BY flat_model)
SELECT s.txn_id, s.split,
       coalesce(tm.m, (SELECT avg(t) FROM tr)) AS town_enc,
       coalesce(fm.m, (SELECT avg(t) FROM tr)) AS flat_model_enc
FROM s LEFT JOIN tm ON tm.town IS NOT DISTINCT FROM s.town
       LEFT JOIN fm ON fm.flat_model IS NOT DISTINCT FROM s.flat_model
WHERE s.split <> 'train'
"""

EXPANDING_TARGET_ENCODING_SQL = "WITH s AS (" + _SPLIT_ROWS_SQL + """),
tr AS (SELECT *, ln(1 + resale_price) AS t FROM s WHERE split = 'train'),
w AS (
  SELECT txn_id,
    sum(t) OVER (ORDER BY year, month_num, txn_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS gs,
    count(t) OVER (ORDER BY year, month_num, txn_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS gn,
    sum(t) OVER (PARTITION BY town ORDER BY year, month_num, txn_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS ts,
    count(t) OVER (PARTITION BY town ORDER BY year, month_num, txn_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS tn,
    sum(t) OVER (PARTITION BY flat_model ORDER BY year, month_num, txn_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS fs,
    count(t) OVER (PARTITION BY flat_model ORDER BY year, month_num, txn_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS fn
  FROM tr
)
SELECT txn_id,
  coalesce(CASE WHEN tn > 0 THEN ts / tn END, CASE WHEN gn > 0 THEN gs / gn END, (SELECT avg(t) FROM tr)) AS town_enc,
  coalesce(CASE WHEN fn > 0 THEN fs / fn END, CASE WHEN gn > 0 THEN gs / gn END, (SELECT avg(t) FROM tr)) AS flat_model_enc
FROM w
"""

TUNING_SUBSET_SQL = "WITH s AS (" + _SPLIT_ROWS_SQL + """)
SELECT txn_id FROM s WHERE split = 'train' ORDER BY year DESC, month_num DESC, txn_id DESC LIMIT 250000
"""


# --------------------------------------------------- weights and subsets


def recency_weights(train: DataFrame, rate: float = 0.006) -> DataFrame:
    """``exp(-rate * m)``, m the months before the latest training month."""
    latest = train.agg(F.max(month_index())).scalar()
    return train.select("txn_id", F.exp(F.lit(-rate) * (latest - month_index())).alias("weight"))


def recency_weights_job(spark: SparkSession, tables_dir: str, rate: float = 0.006) -> DataFrame:
    split = temporal_split(Tables(spark, tables_dir).resale_prices)
    return recency_weights(split.filter(F.col("split") == "train"), rate)


RECENCY_WEIGHTS_SQL = "WITH s AS (" + _SPLIT_ROWS_SQL + """),
tr AS (SELECT * FROM s WHERE split = 'train')
SELECT txn_id, exp(-0.006 * ((SELECT max(year * 12 + month_num - 1) FROM tr) - (year * 12 + month_num - 1))) AS weight FROM tr
"""


def tuning_subset(train: DataFrame, n: int = 250_000) -> DataFrame:
    """The ``n`` most recent training rows by (year, month_num, txn_id).

    Whole months are taken from the newest back using cumulative monthly
    counts; only the boundary month is ranked row by row.
    """
    months = train.groupBy("year", "month_num").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy(F.desc("year"), F.desc("month_num")).rowsBetween(Window.unboundedPreceding, 0)
    months = months.withColumn("_cum", F.sum("_n").over(w)).withColumn("_before", F.col("_cum") - F.col("_n"))
    months = months.filter(F.col("_before") < F.lit(n))
    tagged = train.join(F.broadcast(months.select("year", "month_num", "_n", "_before")), ["year", "month_num"])
    full = tagged.filter(F.col("_before") + F.col("_n") <= F.lit(n))
    edge = tagged.filter(F.col("_before") + F.col("_n") > F.lit(n))
    rn = F.row_number().over(Window.partitionBy("year", "month_num").orderBy(F.desc("txn_id")))
    edge = edge.withColumn("_rn", rn).filter(F.col("_rn") <= F.lit(n) - F.col("_before")).drop("_rn")
    return full.unionByName(edge).drop("_n", "_before")


def tuning_subset_job(spark: SparkSession, tables_dir: str, n: int = 250_000) -> DataFrame:
    split = temporal_split(Tables(spark, tables_dir).resale_prices)
    return tuning_subset(split.filter(F.col("split") == "train"), n).select("txn_id")


# ---------------------------------------------------------- standardise

STANDARDISED_COLUMNS = (
    "floor_area_sqm", "storey_midpoint", "remaining_lease", "lease_commence_date", "year",
    "dist_mrt", "dist_cbd", "dist_primary_school", "dist_major_mall", "dist_hawker_centre",
    "dist_high_demand_primary_school",
)


def standardise(df: DataFrame, train: DataFrame, cols=STANDARDISED_COLUMNS) -> DataFrame:
    """Long-format z-scores ``(txn_id, column_name, z)`` with training mean and population deviation."""
    stats = train.agg(*[F.avg(c).alias(f"m_{c}") for c in cols], *[F.stddev_pop(c).alias(f"s_{c}") for c in cols])
    row = stats.first()
    parts = []
    for c in cols:
        m, s = row[f"m_{c}"], row[f"s_{c}"]
        x = F.col(c).cast("double")
        z = F.when(x.isNull(), F.lit(None).cast("double")).otherwise(
            F.lit(0.0) if (s is None or s == 0 or m is None) else (x - F.lit(m)) / F.lit(s)
        )
        parts.append(F.struct(F.lit(c).alias("column_name"), z.alias("z")))
    return df.select("txn_id", F.explode(F.array(*parts)).alias("p")).select("txn_id", "p.column_name", "p.z")


def feature_standardisation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    split = temporal_split(Tables(spark, tables_dir).resale_prices)
    return standardise(split, split.filter(F.col("split") == "train"))


# ------------------------------------------------------ feature table


MODEL_FEATURES = (
    "flat_type_ordinal", "town_enc", "flat_model_enc", "floor_area_sqm", "storey_midpoint", "flat_age",
    "remaining_lease", "lease_commence_date", "month_sin", "month_cos", "year", "is_mature_estate",
    "dist_mrt", "dist_cbd", "dist_primary_school", "dist_major_mall", "dist_hawker_centre", "hawker_count_1km",
    "dist_high_demand_primary_school", "high_demand_primary_count_1km",
    "town_yoy_appreciation_lag1", "town_5yr_cagr_lag1",
) + tuple(c for c in ROLLING_COLUMNS) + ("sora_3m", "sora_3m_change_3m")


def base_features(sales: DataFrame, towns: DataFrame | None = None) -> DataFrame:
    """Age (floored at 0), month sine and cosine, maturity flag, flat-type ordinal and ``log_price``.

    An unknown flat type gets the median ordinal of ``sales``.
    """
    ordinal = F.try_element_at(F.create_map(*[F.lit(x) for kv in FLAT_TYPE_ORDINALS.items() for x in kv]), F.col("flat_type"))
    middle = sales.agg(F.percentile(ordinal, F.lit(0.5))).scalar()
    out = sales.select(
        "*",
        F.greatest(F.col("year") - F.col("lease_commence_date"), F.lit(0)).alias("flat_age"),
        F.sin(F.lit(2 * math.pi) * F.col("month_num") / 12).alias("month_sin"),
        F.cos(F.lit(2 * math.pi) * F.col("month_num") / 12).alias("month_cos"),
        F.coalesce(ordinal, middle, F.lit(0)).alias("flat_type_ordinal"),
        log_price().alias("log_price"),
    )
    if towns is not None:
        mature = towns.select(F.col("name").alias("_tn"), F.col("is_mature_estate").cast("int").alias("is_mature_estate"))
        out = out.join(F.broadcast(mature), out["town"] == mature["_tn"], "left").drop("_tn")
        out = out.withColumn("is_mature_estate", F.coalesce("is_mature_estate", F.lit(0)))
    else:
        out = out.withColumn("is_mature_estate", F.lit(0))
    return out


def training_features(sales: DataFrame, rate_lines: DataFrame, towns: DataFrame | None = None, also: tuple[str, ...] = ()) -> DataFrame:
    """The model table: every training-period sale with its split, target and the 35 features.

    ``also`` names further columns of ``sales`` to hand on. Only the encodings of training rows need a
    shuffle of the sales; every other value comes from a small table per segment and month.
    """
    split = temporal_split(sales)
    is_train = F.col("split") == "train"
    base, train, held_out = base_features(split, towns), split.filter(is_train), split.filter(~is_train)
    out = expanding_target_encode(train, onto=base.filter(is_train)).unionByName(snapshot_target_encode(held_out, train, onto=base.filter(~is_train)))
    out = segment_lagged_growth(sales, onto=out)
    out = rolling_market_medians(sales, onto=out)
    out = sale_rate_features(split, rate_history_load(rate_lines), onto=out)
    return out.select("txn_id", "split", "town", "flat_type", "flat_model", "month_num", "resale_price", "log_price", *MODEL_FEATURES, *also)


def training_feature_build_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return training_features(t.resale_prices, t.rate_lines, t.towns)


def market_snapshot(features: DataFrame) -> DataFrame:
    """Median of each rolling feature over held-out rows, per segment and overall (town and flat type null)."""
    held = features.filter(F.col("split") != "train")
    aggs = [interp_median(c).alias(c) for c in ROLLING_COLUMNS]
    per_segment = held.groupBy("town", "flat_type").agg(*aggs)
    overall = held.agg(*aggs).select(F.lit(None).cast("string").alias("town"), F.lit(None).cast("string").alias("flat_type"), *ROLLING_COLUMNS)
    return per_segment.unionByName(overall)


def market_snapshot_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    sales = Tables(spark, tables_dir).resale_prices
    split = temporal_split(sales)
    return market_snapshot(split.select("txn_id", "split", "town", "flat_type").join(rolling_market_medians(sales), "txn_id"))


def rate_history_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rate_history_load(Tables(spark, tables_dir).rate_lines)


def sale_rate_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return sale_rate_features(t.resale_prices, rate_history_load(t.rate_lines))


RATE_HISTORY_LOAD_SQL = r"""
WITH b AS (SELECT line_no, string_split(line, ',') AS f FROM rate_lines WHERE line_no > 6),
d AS (
  SELECT try_strptime(trim(f[1]), '%d %b %Y') AS day, TRY_CAST(trim(f[3]) AS DOUBLE) AS rate FROM b
), m AS (
  SELECT strftime(day, '%Y-%m') AS month, avg(rate) AS sora_3m FROM d
  WHERE day IS NOT NULL AND rate IS NOT NULL AND isfinite(rate) GROUP BY 1
)
SELECT month, sora_3m, sora_3m - lag(sora_3m, 3) OVER (ORDER BY month) AS sora_3m_change_3m FROM m ORDER BY month
"""

SALE_RATE_FEATURES_SQL = "WITH r AS (" + RATE_HISTORY_LOAD_SQL + """),
j AS (SELECT s.txn_id, r.sora_3m, r.sora_3m_change_3m FROM resale_prices s LEFT JOIN r ON s.month = r.month)
SELECT txn_id, coalesce(sora_3m, (SELECT quantile_cont(sora_3m, 0.5) FROM j), 0.0) AS sora_3m,
       coalesce(sora_3m_change_3m, 0.0) AS sora_3m_change_3m FROM j
"""

SEGMENT_LAGGED_GROWTH_SQL = """
WITH lt AS (SELECT max(year * 12 + month_num - 1) AS l FROM resale_prices),
m AS (
  SELECT town, flat_type, year, avg(resale_price) AS mean FROM resale_prices
  WHERE year * 12 + month_num - 1 <= (SELECT l FROM lt) - 6 GROUP BY town, flat_type, year
),
mm AS (
  SELECT * FROM m
  UNION ALL
  SELECT DISTINCT town, flat_type, CAST(floor((SELECT l FROM lt) / 12) AS INTEGER), CAST(NULL AS DOUBLE) FROM m
  WHERE NOT EXISTS (SELECT 1 FROM m WHERE year = floor((SELECT l FROM lt) / 12))
),
g AS (
  SELECT town, flat_type, year,
    lag(mean, 1) OVER w AS p1, lag(mean, 2) OVER w AS p2, lag(mean, 6) OVER w AS p6
  FROM mm WINDOW w AS (PARTITION BY town, flat_type ORDER BY year)
)
SELECT s.txn_id,
  coalesce(CASE WHEN p2 > 0 THEN (p1 - p2) / p2 END, 0.0) AS town_yoy_appreciation_lag1,
  coalesce(CASE WHEN p1 > 0 AND p6 > 0 THEN pow(p1 / p6, 0.2) - 1 END, 0.0) AS town_5yr_cagr_lag1
FROM resale_prices s LEFT JOIN g ON s.town IS NOT DISTINCT FROM g.town AND s.flat_type IS NOT DISTINCT FROM g.flat_type AND s.year = g.year
"""

ROLLING_MARKET_MEDIANS_SQL = """
WITH r AS (SELECT *, CASE WHEN floor_area_sqm <> 0 THEN resale_price / floor_area_sqm END AS psf FROM resale_prices WHERE year >= 2015),
seg AS (
  SELECT town, flat_type, year, month_num, quantile_cont(resale_price, 0.5) AS mp, quantile_cont(psf, 0.5) AS ms
  FROM r GROUP BY ALL
), seg_f AS (
  SELECT town, flat_type, year, month_num,
    coalesce(quantile_cont(mp, 0.5) OVER (w ROWS BETWEEN 1 PRECEDING AND 1 PRECEDING), 0.0) AS town_flattype_median_1m,
    coalesce(quantile_cont(mp, 0.5) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING), 0.0) AS town_flattype_median_3m,
    coalesce(quantile_cont(mp, 0.5) OVER (w ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING), 0.0) AS town_flattype_median_6m,
    coalesce(quantile_cont(ms, 0.5) OVER (w ROWS BETWEEN 1 PRECEDING AND 1 PRECEDING), 0.0) AS town_flattype_psf_1m,
    coalesce(quantile_cont(ms, 0.5) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING), 0.0) AS town_flattype_psf_3m
  FROM seg WINDOW w AS (PARTITION BY town, flat_type ORDER BY year, month_num)
), tw AS (
  SELECT town, year, month_num, quantile_cont(resale_price, 0.5) AS mp, count(*) AS n FROM r GROUP BY ALL
), tw_f AS (
  SELECT town, year, month_num,
    coalesce(quantile_cont(mp, 0.5) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING), 0.0) AS town_median_3m,
    CAST(coalesce(sum(n) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS town_txn_volume_3m
  FROM tw WINDOW w AS (PARTITION BY town ORDER BY year, month_num)
), nat AS (
  SELECT year, month_num, quantile_cont(psf, 0.5) AS ms FROM r GROUP BY ALL
), nat_f AS (
  SELECT year, month_num,
    coalesce(quantile_cont(ms, 0.5) OVER (w ROWS BETWEEN 1 PRECEDING AND 1 PRECEDING), 0.0) AS national_median_psf_1m,
    coalesce(quantile_cont(ms, 0.5) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING), 0.0) AS national_median_psf_3m
  FROM nat WINDOW w AS (ORDER BY year, month_num)
)
SELECT r.txn_id, town_flattype_median_1m, town_flattype_median_3m, town_flattype_median_6m,
  town_flattype_psf_1m, town_flattype_psf_3m, town_median_3m, town_txn_volume_3m,
  coalesce(CASE WHEN town_flattype_median_6m <> 0 THEN (town_flattype_median_3m - town_flattype_median_6m) / town_flattype_median_6m END, 0.0) AS price_momentum_3m,
  coalesce(CASE WHEN town_flattype_psf_3m <> 0 THEN (town_flattype_psf_1m - town_flattype_psf_3m) / town_flattype_psf_3m END, 0.0) AS psf_change_1m_vs_3m,
  national_median_psf_1m, national_median_psf_3m
FROM r
LEFT JOIN seg_f s ON r.town IS NOT DISTINCT FROM s.town AND r.flat_type IS NOT DISTINCT FROM s.flat_type AND r.year = s.year AND r.month_num = s.month_num
LEFT JOIN tw_f t ON r.town IS NOT DISTINCT FROM t.town AND r.year = t.year AND r.month_num = t.month_num
LEFT JOIN nat_f n ON r.year = n.year AND r.month_num = n.month_num
"""
