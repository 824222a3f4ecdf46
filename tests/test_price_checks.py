"""The constant-quality index against a plain least-squares fit, and nearby prices against SQL."""

import math
import random

import numpy as np
import pytest

from resalekit.operators import nearby_prices, price_index
from tests.helpers import assert_matches_sql

SALES = "town string, block string, street_name string, flat_type string, year int, month_num int, resale_price double, floor_area_sqm double"


def made_up_sales() -> list[tuple]:
    rng = random.Random(5)
    rows = [(rng.choice("AB"), str(rng.randint(1, 6)), None, "4 Room", 2000 + rng.randint(0, 1), rng.randint(1, 12), rng.uniform(2e5, 6e5), rng.uniform(60, 120)) for _ in range(150)]
    rows += [("A", "far", "s", "4 Room", 2010, m, 3e5 * m, 100.0) for m in (1, 4, 4)]  # linked with each other only
    return rows + [("A", "once", "s", "4 Room", 2020, 1, 9e5, 90.0), ("A", "1", None, "4 Room", 2030, 1, 0.0, 90.0), ("A", "1", None, "4 Room", 2030, 1, None, 90.0)]


def fitted_index(rows: list[tuple]) -> dict[str, float]:
    """Quarter levels relative to 2000-Q1 by a least-squares fit over all sales, with one column per unit and quarter."""
    units, quarters = sorted({r[:4] for r in rows}, key=str), sorted({(r[4], (r[5] + 2) // 3) for r in rows})
    matrix = np.zeros((len(rows), len(units) + len(quarters)))
    for i, r in enumerate(rows):
        matrix[i, units.index(r[:4])] = matrix[i, len(units) + quarters.index((r[4], (r[5] + 2) // 3))] = 1
    level = np.linalg.lstsq(matrix, np.log([r[6] / r[7] for r in rows]), rcond=None)[0][len(units):]
    return {f"{y}-Q{q}": 100 * math.exp(v - level[0]) for (y, q), v in zip(quarters, level)}


@pytest.mark.parametrize("scope, town", [("market", "ALL"), ("town", "A"), ("town", "B")])
def test_index_is_the_least_squares_fit(spark, scope, town):
    rows = made_up_sales()
    found = {r.quarter: r for r in price_index.constant_quality_index(spark.createDataFrame(rows, SALES)).where(f"scope = '{scope}' and town = '{town}'").collect()}
    linked = [r for r in rows if r[4] < 2002 and town in ("ALL", r[0])]
    want = fitted_index(linked)
    assert {q: r["index"] for q, r in found.items() if q < "2002"} == pytest.approx(want)
    assert sum(r.sales for q, r in found.items() if q < "2002") == len(linked)
    if town != "B":
        assert (found["2010-Q2"].base_quarter, found["2020-Q1"].base_quarter, found["2020-Q1"]["index"]) == ("2010-Q1", "2020-Q1", 100)
        assert found["2010-Q2"]["index"] == pytest.approx(400) and "2030-Q1" not in found


def test_index_of_no_sales(spark):
    assert price_index.constant_quality_index(spark.createDataFrame([], SALES)).collect() == []


def test_nearby_prices_match_sql(spark, sf001):
    assert_matches_sql(nearby_prices.nearby_price_check_job(spark, sf001), sf001, nearby_prices.NEARBY_PRICE_CHECK_SQL)


def test_nearby_prices_count_repeated_and_unpriced_sales(spark):
    month = lambda txn, month_num, price, lat=1.3, kind="4 Room": (txn, kind, 2020, month_num, price, 100.0, lat, 103.8)
    rows = [month(1, 1, 1e5), month(2, 1, 1e5), month(3, 2, 3e5, 1.3089), month(4, 2, 9e5, 1.3091), month(5, 2, None), month(6, 3, 4e5), month(7, 3, 2e5, kind=None)]
    sales = spark.createDataFrame(rows, "txn_id long, flat_type string, year int, month_num int, resale_price double, floor_area_sqm double, latitude double, longitude double")
    found = {r[0]: tuple(r[1:]) for r in nearby_prices.nearby_price_check(sales).collect()}
    assert found[1] == (0, None, None) and found[7] == (0, None, None)
    assert found[5] == (2, 1000.0, None) and found[6] == (4, 1000.0, 4.0)


def test_nearby_prices_never_pass_through_the_driver(spark, sf001):
    """Stored files are much smaller than the rows made from them, so that Spark would take those for small."""
    plan = nearby_prices.nearby_price_check_job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "Broadcast" not in plan


@pytest.mark.parametrize("latitude", [0.0, 1.35, -60.0, 89.999])
def test_a_circle_stays_within_the_cells_around_it(latitude):
    height, width = nearby_prices.grid_steps(abs(latitude), 1.0)
    reach = math.degrees(1 / 6371)
    assert height >= reach and width >= min(360, reach / math.cos(math.radians(latitude)))
