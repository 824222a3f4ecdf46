"""Rows that lack a value, or carry more than is needed, in small made-up inputs."""

from __future__ import annotations

import json

from resalekit.operators.valuation import key_tradeoff
from resalekit.sources.geojson import scan_geojson_points


def test_a_valuation_without_a_lease_start_is_never_the_best_lease(spark):
    rows = [(1, 7, None, 90.0, 100.0), (2, 7, 1980, 90.0, 400.0), (3, 7, 2015, 90.0, 500.0), (4, 8, None, 90.0, 1.0), (5, 8, 2015, 90.0, 1.0)]
    requests = spark.createDataFrame(rows, "request_id long, user_id long, lease_commence int, floor_area double, predicted_price double")
    distances = spark.createDataFrame([(i, 1.0) for i in range(1, 6)], "request_id long, dist_mrt double")
    found = key_tradeoff(requests, distances, as_of_year=2026).collect()
    assert [(r.user_id, r.tradeoff, r.best_request_id) for r in found] == [(7, "lease", 3)]


def test_points_with_an_altitude_or_a_blank_name_are_read(spark):
    def point(name, other, *at):
        return {"geometry": {"type": "Point", "coordinates": at}, "properties": {"NAME": name, "ADDRESSBUILDINGNAME": other}}

    doc = json.dumps({"features": [point("A", "x", 103.8, 1.3, 12.0), point(" ", "B", 103.9, 1.4), point("", "", 103.9, 1.4)]})
    found = scan_geojson_points(spark.createDataFrame([(1, doc)], "doc_id long, doc string")).collect()
    assert sorted((r.name, r.lat, r.lng) for r in found) == [("A", 1.3, 103.8), ("B", 1.4, 103.9)]
