"""Each sale against similar sales nearby in the year before it, to find misprinted and unusual prices."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from resalekit.functions.exprs import EARTH_RADIUS_KM
from resalekit.sources.tables import Tables

PLACE = ["flat_type", "month_at", "lat", "lng"]


def grid_steps(farthest_north: float, radius_km: float) -> tuple[float, float]:
    """Cell height and width in degrees so that a circle never leaves the 3 x 3 cells around its centre.

    ``farthest_north`` is the greatest distance of any point from the equator, in degrees.
    """
    height = math.degrees(radius_km / EARTH_RADIUS_KM) * 1.001
    narrowing = math.cos(math.radians(min(90.0, farthest_north + height)))
    return height, height / narrowing if narrowing > 0.01 else 400.0


def on_sphere(places: pd.DataFrame) -> np.ndarray:
    """Points of the unit sphere, one column per place."""
    lat, lng = np.radians(places["lat"].to_numpy()), np.radians(places["lng"].to_numpy())
    return np.array([np.cos(lat) * np.cos(lng), np.cos(lat) * np.sin(lng), np.sin(lat)])


def local_prices(asked: pd.DataFrame, sold: pd.DataFrame, radius_km: float) -> pd.DataFrame:
    """Neighbours and their median price for the months and places ``asked`` of one flat type and cell.

    ``sold`` has the prices in and around the cell; it is sorted by price once, so that each median is
    found by counting.
    """
    sold = sold.sort_values("price_sqm")
    months, prices, n, priced = (sold[c].to_numpy() for c in ("month_at", "price_sqm", "n", "priced"))
    points, farthest = on_sphere(sold), (2 * math.sin(min(radius_km / EARTH_RADIUS_KM, math.pi) / 2)) ** 2
    found = []
    for month, places in asked.groupby("month_at"):
        recent = np.flatnonzero((months >= month - 12) & (months < month))
        (x, y, z), centres = points[:, recent], on_sphere(places).T
        for index, (a, b, c) in zip(places.index, centres):
            near = recent[(x - a) ** 2 + (y - b) ** 2 + (z - c) ** 2 <= farthest]
            if len(near):
                upto = priced[near].cumsum()
                middle = near[np.searchsorted(upto, [(upto[-1] - 1) // 2, upto[-1] // 2], side="right")] if upto[-1] else None
                found.append((index, n[near].sum(), None if middle is None else prices[middle].mean()))
    found = pd.DataFrame(found, columns=["index", "neighbours", "local_price_sqm"]).set_index("index")
    return asked[PLACE].join(found, how="inner")


def nearby_price_check(sales: DataFrame, radius_km: float = 1.0) -> DataFrame:
    """Per located sale, the number and median price per square metre of its neighbours.

    Neighbours are the located sales of the same flat type within ``radius_km`` in the twelve calendar
    months before the sale's own. They are searched once for each flat type, month and place, and equal
    prices of one place and month travel as one row with their number, so a place with very many sales
    costs no more than its distinct prices. Each flat type and grid cell is searched by itself, together
    with the prices of the cells around it, so pairs of neighbours are never stored or sent. Places on
    either side of the 180th meridian are not neighbours.
    """
    located = sales.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull() & (F.col("floor_area_sqm") > 0)).select(
        "txn_id", "flat_type", (F.col("year") * 12 + F.col("month_num") - 1).alias("month_at"), F.col("latitude").alias("lat"), F.col("longitude").alias("lng"),
        (F.col("resale_price") / F.col("floor_area_sqm")).alias("price_sqm"),
    )
    height, width = grid_steps(located.agg(F.max(F.abs("lat"))).first()[0] or 0.0, radius_km)
    row, column = F.floor(F.col("lat") / height).alias("row"), F.floor(F.col("lng") / width).alias("column")

    around = lambda at: F.explode(F.sequence(F.col(at) - 1, F.col(at) + 1)).alias(at)
    dated = located.dropna(subset=["flat_type", "month_at"])
    prices = dated.groupBy(*PLACE, "price_sqm").agg(F.count("*").alias("n"), F.count("price_sqm").alias("priced")).select("*", row, column)
    prices = prices.select(*PLACE, "price_sqm", "n", "priced", around("row"), "column").select(*PLACE, "price_sqm", "n", "priced", "row", around("column"))
    asked = dated.select(*PLACE).distinct().select("*", row, column)
    cell = ["flat_type", "row", "column"]
    local = asked.groupBy(*cell).cogroup(prices.groupBy(*cell)).applyInPandas(
        lambda asked, sold: local_prices(asked, sold, radius_km), "flat_type string, month_at int, lat double, lng double, neighbours long, local_price_sqm double"
    )
    return located.join(local, PLACE, "left").select(
        "txn_id", F.coalesce("neighbours", F.lit(0)).alias("neighbours"), "local_price_sqm",
        F.when(F.col("local_price_sqm") != 0, F.col("price_sqm") / F.col("local_price_sqm")).alias("price_ratio"),
    )


def nearby_price_check_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return nearby_price_check(Tables(spark, tables_dir).resale_prices)


NEARBY_PRICE_CHECK_SQL = """
WITH s AS (
  SELECT txn_id, flat_type, year * 12 + month_num AS m, radians(latitude) AS lat, radians(longitude) AS lng,
         resale_price / floor_area_sqm AS price_sqm
  FROM resale_prices WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND floor_area_sqm > 0
), n AS (
  SELECT a.txn_id, count(*) AS neighbours, quantile_cont(b.price_sqm, 0.5) AS local_price_sqm
  FROM s a JOIN s b ON a.flat_type = b.flat_type AND b.m >= a.m - 12 AND b.m < a.m
   AND 2 * 6371 * asin(sqrt(sin((a.lat - b.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((a.lng - b.lng) / 2) ** 2)) <= 1
  GROUP BY a.txn_id
)
SELECT txn_id, coalesce(neighbours, 0) AS neighbours, local_price_sqm, price_sqm / nullif(local_price_sqm, 0) AS price_ratio
FROM s LEFT JOIN n USING (txn_id)
"""
