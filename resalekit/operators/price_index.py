"""A quarterly price index that compares like with like."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from resalekit.sources.tables import Tables

UNIT = ["town", "block", "street_name", "flat_type"]


def quarter_equations(sales: DataFrame) -> DataFrame:
    """The least-squares equations between quarters, with the units' own levels eliminated, per town.

    One row per town and two quarters (``first`` up to ``second``) in which some unit sold: their
    ``weight``; where both are the same quarter also its ``value`` and number of ``sales``. The calendar
    bounds the quarters of a unit, so a unit's pairs of quarters stay few however often it sells.
    """
    quarter = F.concat_ws("-Q", "year", F.ceil(F.col("month_num") / 3).cast("int"))
    counted = sales.where((F.col("resale_price") > 0) & (F.col("floor_area_sqm") > 0) & F.col("year").isNotNull() & F.col("month_num").isNotNull())
    cells = counted.groupBy(*UNIT, quarter.alias("quarter")).agg(F.count("*").alias("n"), F.avg(F.log(F.col("resale_price") / F.col("floor_area_sqm"))).alias("level"))
    units = cells.groupBy(*UNIT).agg(
        F.collect_list(F.struct("quarter", "n", "level")).alias("cells"), F.sum("n").alias("total"), (F.sum(F.col("n") * F.col("level")) / F.sum("n")).alias("mean")
    )
    each = units.select("town", "total", "mean", "cells", F.explode("cells").alias("a"))
    pairs = each.select("town", "total", "mean", "a", F.explode(F.filter("cells", lambda b: b["quarter"] >= F.col("a.quarter"))).alias("b"))
    own = F.when(F.col("a.quarter") == F.col("b.quarter"), F.col("a.n")).otherwise(0)
    return pairs.groupBy("town", F.col("a.quarter").alias("first"), F.col("b.quarter").alias("second")).agg(
        F.sum(own - F.col("a.n") * F.col("b.n") / F.col("total")).alias("weight"),
        F.sum(own * (F.col("a.level") - F.col("mean"))).alias("value"),
        F.sum(own).alias("sales"),
    )


def solve_quarters(equations: pd.DataFrame) -> pd.DataFrame:
    """The index of each quarter from one scope's equations; linked quarters share the earliest as their base."""
    quarters = sorted(equations["first"].unique())
    place = {quarter: i for i, quarter in enumerate(quarters)}
    rows, columns = equations["first"].map(place), equations["second"].map(place)
    weights = np.zeros((len(quarters), len(quarters)))
    weights[rows, columns] = weights[columns, rows] = equations["weight"]
    own = equations[rows == columns].set_index("first").loc[quarters]
    base, level = np.full(len(quarters), -1), np.zeros(len(quarters))
    for start in range(len(quarters)):
        if base[start] >= 0:
            continue
        base[start], reached = start, [start]
        for i in reached:
            for j in np.flatnonzero((weights[i] != 0) & (base < 0)):
                base[j] = start
                reached.append(j)
        others = sorted(reached[1:])
        if others:
            level[others] = np.linalg.solve(weights[np.ix_(others, others)], own["value"].to_numpy()[others])
    return pd.DataFrame({
        "scope": equations["scope"].iloc[0], "town": equations["town"].iloc[0], "quarter": quarters,
        "base_quarter": [quarters[i] for i in base], "index": 100 * np.exp(level), "sales": own["sales"].to_numpy(),
    })


def constant_quality_index(sales: DataFrame) -> DataFrame:
    """Quarterly index of the price per square metre for the whole market and for each town.

    Every unit (block, street and flat type of a town) and every quarter has a level, fitted by least
    squares to the logarithms of all sales, so a changing mix of units does not move the index. Only
    quarters linked by units that sold in both are comparable; each such set starts at 100.
    """
    scopes = F.explode(F.array(F.struct(F.lit("market").alias("scope"), F.lit("ALL").alias("town")), F.struct(F.lit("town").alias("scope"), F.col("town").alias("town"))))
    equations = quarter_equations(sales).select(scopes.alias("of"), "first", "second", "weight", "value", "sales")
    equations = equations.groupBy("of.scope", "of.town", "first", "second").agg(*[F.sum(c).alias(c) for c in ("weight", "value", "sales")])
    return equations.groupBy("scope", "town").applyInPandas(solve_quarters, "scope string, town string, quarter string, base_quarter string, index double, sales long")


def constant_quality_index_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return constant_quality_index(Tables(spark, tables_dir).resale_prices)
