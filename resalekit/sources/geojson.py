"""Named points from GeoJSON feature collections."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from resalekit.functions import parse_number

GEOJSON_SCHEMA = (
    "features ARRAY<STRUCT<geometry: STRUCT<type: STRING, coordinates: ARRAY<STRING>>, properties: MAP<STRING, STRING>>>"
)


def scan_geojson_points(docs: DataFrame, doc_col: str = "doc", order_col: str = "doc_id") -> DataFrame:
    """``name, lat, lng`` of the Point features with numeric coordinates (longitude first; an altitude may follow).

    The name is the ``NAME`` property, if blank or absent ``ADDRESSBUILDINGNAME``; blank
    names are dropped and the first point per name (document order, then
    feature order) wins.
    """
    parsed = docs.select(F.col(order_col).alias("_doc"), F.from_json(F.col(doc_col), GEOJSON_SCHEMA).alias("g"))
    feats = parsed.select("_doc", F.posexplode(F.coalesce(F.col("g.features"), F.array())).alias("_pos", "f"))
    coords = F.col("f.geometry.coordinates")
    lng, lat = parse_number(F.try_element_at(coords, F.lit(1))), parse_number(F.try_element_at(coords, F.lit(2)))
    named = [F.trim(F.try_element_at(F.col("f.properties"), F.lit(key))) for key in ("NAME", "ADDRESSBUILDINGNAME")]
    name = F.coalesce(*[F.when(n != "", n) for n in named])
    pts = feats.select("_doc", "_pos", name.alias("name"), lat.alias("lat"), lng.alias("lng"),
                       (F.col("f.geometry.type") == "Point").alias("_point"), F.size(coords).alias("_n"))
    valid = pts.filter(F.col("_point") & (F.col("_n") >= 2) & F.col("lat").isNotNull() & F.col("lng").isNotNull()
                       & F.col("name").isNotNull() & (F.col("name") != ""))
    first = valid.groupBy("name").agg(F.min_by(F.struct("lat", "lng"), F.struct("_doc", "_pos")).alias("p"))
    return first.select("name", F.col("p.lat").alias("lat"), F.col("p.lng").alias("lng"))
