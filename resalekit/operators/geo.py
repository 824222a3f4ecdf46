"""Reference points, geocoding and proximity enrichment.

* amenity lists are validated and normalised once, then used as search targets
* unlocated addresses are classified against the cache and failure log
* geocoding is an equi-join of candidate texts against a gazetteer table
* proximity columns are computed once per distinct location with the exact
  grid-cell searches of :mod:`resalekit.operators.spatial`, then joined back
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from resalekit.functions import collapse_spaces, haversine_km, round_half_even, title_case
from resalekit.operators import spatial
from resalekit.operators.lookup_texts import search_texts

CITY_CENTRE = (1.2832, 103.8517)
NEAREST_KINDS = {
    "dist_mrt": "mrt_station",
    "dist_primary_school": "primary_school",
    "dist_major_mall": "major_mall",
    "dist_hawker_centre": "hawker_centre",
    "dist_high_demand_primary_school": "high_demand_primary_school",
}
COUNT_KINDS = {
    "hawker_count_1km": "hawker_centre",
    "high_demand_primary_count_1km": "high_demand_primary_school",
}
REQUIRED_KINDS = ("mrt_station", "primary_school", "high_demand_primary_school", "hawker_centre", "major_mall")
PROXIMITY_COLUMNS = (
    "dist_mrt", "dist_cbd", "dist_primary_school", "dist_major_mall", "dist_hawker_centre",
    "hawker_count_1km", "dist_high_demand_primary_school", "high_demand_primary_count_1km",
)


class MissingAmenityKind(ValueError):
    """Raised when an amenity kind needed for distances has no usable point."""


# ------------------------------------------------------------ amenity lists


def amenity_reference_load(amenities: DataFrame, order_col: str = "input_order") -> DataFrame:
    """Validated amenity points: coordinates present, names non-blank, stations normalised.

    Station names lose a trailing ``MRT STATION`` or ``LRT STATION`` and are
    title-cased; the first row per (kind, name) in input order is kept.
    Fails when one of the five distance kinds has no row left.
    """
    valid = amenities.filter(
        F.col("lat").isNotNull() & F.col("lng").isNotNull() & ~F.isnan("lat") & ~F.isnan("lng")
        & F.col("name").isNotNull() & (F.trim("name") != "")
    )
    station = F.col("kind") == "mrt_station"
    stripped = F.regexp_replace(F.trim("name"), r"(?i)\s+(MRT|LRT) STATION$", "")
    name = F.when(station, title_case(F.trim(stripped))).otherwise(F.trim("name"))
    named = valid.withColumn("name", name)
    cols = ["kind", "name", "lat", "lng", "rank", "canonical_name"] + [c for c in ("line", "opening_year") if c in amenities.columns]
    winner = F.min_by(F.struct(*[F.col(c) for c in cols]), F.col(order_col))
    stations = named.filter(station).groupBy("kind", "name").agg(winner.alias("r")).select("r.*")
    others = named.filter(~station).select(*cols)
    out = stations.unionByName(others)
    present = {r["kind"] for r in out.groupBy("kind").count().collect()}
    missing = [k for k in REQUIRED_KINDS if k not in present]
    if missing:
        raise MissingAmenityKind(f"amenity kinds without points: {', '.join(missing)}")
    return out


def school_key(name: Column) -> Column:
    """Normalised school name: upper case, '&' to AND, ST to SAINT, punctuation and
    the words PRIMARY, SCHOOL, JUNIOR and HIGH removed, spaces collapsed."""
    t = collapse_spaces(F.upper(name))
    t = F.regexp_replace(t, "&", " AND ")
    t = F.regexp_replace(t, r"ST\.", "SAINT ")
    t = F.regexp_replace(t, r"\bST\b", "SAINT")
    t = F.regexp_replace(t, r"[\p{P}\p{S}]", " ")
    t = F.regexp_replace(t, r"\b(PRIMARY|SCHOOL|JUNIOR|HIGH)\b", " ")
    return collapse_spaces(t)


def ranked_school_matching(amenities: DataFrame, order_col: str = "input_order") -> DataFrame:
    """Ranked schools matched to located primary schools by normalised name.

    The ranked side uses ``canonical_name`` when present. For each key the
    last primary school in input order wins. Unmatched schools keep null
    coordinates.
    """
    schools = amenities.filter(
        (F.col("kind") == "primary_school") & F.col("lat").isNotNull() & F.col("lng").isNotNull()
        & ~F.isnan("lat") & ~F.isnan("lng") & F.col("name").isNotNull()
    )
    by_key = schools.groupBy(school_key(F.col("name")).alias("_key")).agg(
        F.max_by(F.struct(F.col("name").alias("school"), "lat", "lng"), F.col(order_col)).alias("m")
    )
    ranked = amenities.filter(F.col("kind") == "high_demand_primary_school").select(
        "rank", "name", school_key(F.coalesce("canonical_name", "name")).alias("_key")
    )
    joined = ranked.join(by_key, "_key", "left")
    return joined.select(
        "rank", "name", F.col("m.school").alias("school"), F.col("m.lat").alias("lat"), F.col("m.lng").alias("lng"),
        F.col("m").isNotNull().alias("matched"),
    )


# --------------------------------------------------------- pending geocodes


def pending_geocode_classes(sales: DataFrame, cache: DataFrame, failures: DataFrame) -> DataFrame:
    """Distinct unlocated addresses as 'cached', 'failed' or 'new' (cache wins), with row counts."""
    pending = sales.filter(F.col("latitude").isNull() & F.col("full_address").isNotNull()).groupBy("full_address").agg(
        F.count(F.lit(1)).alias("rows")
    )
    cached = cache.select("full_address").distinct().withColumn("_c", F.lit(True))
    failed = failures.select("full_address").distinct().withColumn("_f", F.lit(True))
    out = pending.join(cached, "full_address", "left").join(failed, "full_address", "left")
    status = F.when(F.col("_c"), "cached").when(F.col("_f"), "failed").otherwise("new")
    return out.select("full_address", status.alias("status"), "rows")


PENDING_GEOCODE_CLASSES_SQL = """
WITH p AS (
  SELECT full_address, count(*) AS rows FROM resale_prices
  WHERE latitude IS NULL AND full_address IS NOT NULL GROUP BY full_address
)
SELECT p.full_address,
       CASE WHEN p.full_address IN (SELECT full_address FROM geocode_cache) THEN 'cached'
            WHEN p.full_address IN (SELECT full_address FROM geocode_failures) THEN 'failed'
            ELSE 'new' END AS status,
       rows
FROM p
"""


def gazetteer_lookup(addresses: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """First candidate of each address found in the gazetteer: ``full_address, latitude, longitude``.

    The candidates are equi-joined to the gazetteer on the upper-cased text;
    ``min_by`` over the candidate position picks the earliest hit.
    """
    cands = search_texts(addresses.select("full_address").distinct())
    g = gazetteer.select(F.col("search_text"), "latitude", "longitude")
    hits = cands.join(g, F.upper(cands["candidate"]) == g["search_text"])
    return hits.groupBy("full_address").agg(
        F.min_by(F.struct("latitude", "longitude"), F.col("pos")).alias("h")
    ).select("full_address", F.col("h.latitude").alias("latitude"), F.col("h.longitude").alias("longitude"))


def geocode_resolution(sales: DataFrame, cache: DataFrame, failures: DataFrame, gazetteer: DataFrame):
    """(located sales, gazetteer hits, new misses) for one geocoding refresh."""
    classes = pending_geocode_classes(sales, cache, failures)
    from_cache = classes.filter(F.col("status") == "cached").join(
        cache.select("full_address", F.col("latitude").alias("_clat"), F.col("longitude").alias("_clng")), "full_address"
    ).select("full_address", "_clat", "_clng")
    new = classes.filter(F.col("status") == "new").select("full_address")
    hits = gazetteer_lookup(new, gazetteer)
    misses = new.join(hits, "full_address", "left_anti")
    g = hits.select("full_address", F.col("latitude").alias("_glat"), F.col("longitude").alias("_glng"))
    joined = sales.join(from_cache, "full_address", "left").join(g, "full_address", "left")
    stored = F.col("latitude").isNotNull()
    by = (
        F.when(stored, "stored")
        .when(F.col("_clat").isNotNull(), "cache")
        .when(F.col("_glat").isNotNull(), "gazetteer")
    )
    lat = F.when(stored, F.col("latitude")).otherwise(F.coalesce("_clat", "_glat"))
    lng = F.when(stored, F.col("longitude")).otherwise(F.coalesce("_clng", "_glng"))
    located = joined.withColumn("located_by", by).withColumn("latitude", lat).withColumn("longitude", lng).drop(
        "_clat", "_clng", "_glat", "_glng"
    )
    return located, hits, misses


# ------------------------------------------------------- proximity columns


def distinct_locations(sales: DataFrame) -> DataFrame:
    """Distinct located coordinates with a stable id: each location is searched once."""
    return sales.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        F.col("latitude").alias("p_lat"), F.col("longitude").alias("p_lng")
    ).distinct().withColumn("pid", F.xxhash64("p_lat", "p_lng"))


def amenity_targets(amenities: DataFrame) -> DataFrame:
    return amenities.select("kind", F.col("name").alias("t_name"), F.col("lat").alias("t_lat"), F.col("lng").alias("t_lng"))


def location_proximity(points: DataFrame, amenities: DataFrame, radius_km: float = 1.0) -> DataFrame:
    """The eight proximity columns per location id ``pid`` (``p_lat``, ``p_lng`` given)."""
    targets = amenity_targets(amenities)
    nearest = spatial.nearest_k(points, targets.filter(F.col("kind").isin(*NEAREST_KINDS.values())), k=1)
    near = nearest.groupBy("pid").agg(
        *[F.max(F.when(F.col("kind") == kind, F.col("dist_km"))).alias(col) for col, kind in NEAREST_KINDS.items()]
    )
    counts = spatial.count_within(points, targets.filter(F.col("kind").isin(*COUNT_KINDS.values())), radius_km)
    cnt = counts.groupBy("pid").agg(
        *[F.max(F.when(F.col("kind") == kind, F.col("count"))).alias(col) for col, kind in COUNT_KINDS.items()]
    )
    out = points.join(near, "pid", "left").join(cnt, "pid", "left")
    return out.select(
        "pid", "p_lat", "p_lng",
        round_half_even("dist_mrt", 4).alias("dist_mrt"),
        haversine_km("p_lat", "p_lng", F.lit(CITY_CENTRE[0]), F.lit(CITY_CENTRE[1])).alias("dist_cbd"),
        round_half_even("dist_primary_school", 4).alias("dist_primary_school"),
        round_half_even("dist_major_mall", 4).alias("dist_major_mall"),
        round_half_even("dist_hawker_centre", 4).alias("dist_hawker_centre"),
        F.coalesce("hawker_count_1km", F.lit(0)).cast("int").alias("hawker_count_1km"),
        round_half_even("dist_high_demand_primary_school", 4).alias("dist_high_demand_primary_school"),
        F.coalesce("high_demand_primary_count_1km", F.lit(0)).cast("int").alias("high_demand_primary_count_1km"),
    )


def proximity_enrichment(sales: DataFrame, amenities: DataFrame) -> DataFrame:
    """Sales with the eight proximity columns recomputed from ``amenities`` (validated points).

    The searches run once per distinct location; the results are joined back
    on the coordinates. Unlocated sales get nulls in all eight.
    """
    points = distinct_locations(sales)
    prox = location_proximity(points, amenities)
    base = sales.drop(*[c for c in PROXIMITY_COLUMNS if c in sales.columns])
    joined = base.join(
        prox.drop("pid"),
        (base["latitude"] == prox["p_lat"]) & (base["longitude"] == prox["p_lng"]),
        "left",
    ).drop("p_lat", "p_lng")
    return joined.select(*base.columns, *PROXIMITY_COLUMNS)


# ---------------------------------------------------------- block attributes

DISTANCE_COLUMNS = (
    "dist_mrt", "dist_cbd", "dist_primary_school", "dist_major_mall", "dist_hawker_centre",
    "dist_high_demand_primary_school",
)


def block_attributes(sales: DataFrame) -> DataFrame:
    """One row per (block, street_name): latest town, mean coordinates and distances, rounded mean counts."""
    return sales.groupBy("block", "street_name").agg(
        F.max_by("town", "txn_id").alias("town"),
        F.avg("latitude").alias("latitude"),
        F.avg("longitude").alias("longitude"),
        *[F.avg(c).alias(c) for c in DISTANCE_COLUMNS],
        round_half_even(F.avg("hawker_count_1km")).cast("int").alias("hawker_count_1km"),
        round_half_even(F.avg("high_demand_primary_count_1km")).cast("int").alias("high_demand_primary_count_1km"),
        F.count(F.lit(1)).alias("sales"),
    )


BLOCK_ATTRIBUTES_SQL = """
SELECT block, street_name, arg_max(town, txn_id) AS town,
       avg(latitude) AS latitude, avg(longitude) AS longitude,
       avg(dist_mrt) AS dist_mrt, avg(dist_cbd) AS dist_cbd, avg(dist_primary_school) AS dist_primary_school,
       avg(dist_major_mall) AS dist_major_mall, avg(dist_hawker_centre) AS dist_hawker_centre,
       avg(dist_high_demand_primary_school) AS dist_high_demand_primary_school,
       CAST(round_even(avg(hawker_count_1km), 0) AS INTEGER) AS hawker_count_1km,
       CAST(round_even(avg(high_demand_primary_count_1km), 0) AS INTEGER) AS high_demand_primary_count_1km,
       count(*) AS sales
FROM resale_prices GROUP BY block, street_name
"""

_PROFILE = (
    ("avg_dist_mrt", "dist_mrt"), ("avg_dist_cbd", "dist_cbd"), ("avg_dist_school", "dist_primary_school"),
    ("avg_dist_mall", "dist_major_mall"), ("avg_dist_hawker", "dist_hawker_centre"),
    ("avg_hawker_count_1km", "hawker_count_1km"), ("avg_dist_high_demand_school", "dist_high_demand_primary_school"),
    ("avg_high_demand_primary_count_1km", "high_demand_primary_count_1km"),
)


def town_amenity_profile(blocks: DataFrame) -> DataFrame:
    """Per town: unweighted means over its blocks (with a station distance) of the proximity columns and coordinates."""
    return blocks.filter(F.col("dist_mrt").isNotNull()).groupBy("town").agg(
        *[F.avg(src).alias(name) for name, src in _PROFILE],
        F.avg("latitude").alias("avg_lat"), F.avg("longitude").alias("avg_lng"),
    )


def street_amenity_profile(blocks: DataFrame) -> DataFrame:
    """Per town and street (upper-cased, trimmed): means of the proximity columns over its blocks."""
    return blocks.groupBy("town", F.upper(F.trim("street_name")).alias("street")).agg(
        *[F.avg(src).alias(name) for name, src in _PROFILE], F.count(F.lit(1)).alias("blocks")
    )


_PROFILE_SQL = ", ".join(f"avg({src}) AS {name}" for name, src in _PROFILE)
TOWN_AMENITY_PROFILE_SQL = (
    "WITH b AS (" + BLOCK_ATTRIBUTES_SQL + ") SELECT town, " + _PROFILE_SQL
    + ", avg(latitude) AS avg_lat, avg(longitude) AS avg_lng FROM b WHERE dist_mrt IS NOT NULL GROUP BY town"
)
STREET_AMENITY_PROFILE_SQL = (
    "WITH b AS (" + BLOCK_ATTRIBUTES_SQL + ") SELECT town, upper(trim(street_name)) AS street, " + _PROFILE_SQL
    + ", count(*) AS blocks FROM b GROUP BY town, upper(trim(street_name))"
)


# --------------------------------------------------------- planned stations


def block_points(sales: DataFrame) -> DataFrame:
    """Distinct (town, block, street_name) with mean located coordinates, else the town's mean; unplaceable dropped."""
    located = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    blocks = sales.groupBy("town", "block", "street_name").agg(
        F.avg(F.when(located, F.col("latitude"))).alias("_lat"), F.avg(F.when(located, F.col("longitude"))).alias("_lng")
    )
    towns = sales.filter(located).groupBy(F.col("town").alias("_town")).agg(
        F.avg("latitude").alias("_tlat"), F.avg("longitude").alias("_tlng")
    )
    out = blocks.join(towns, blocks["town"].eqNullSafe(towns["_town"]), "left")
    has_own = F.col("_lat").isNotNull() & F.col("_lng").isNotNull()
    return out.select(
        "town", "block", "street_name",
        F.when(has_own, F.col("_lat")).otherwise(F.col("_tlat")).alias("p_lat"),
        F.when(has_own, F.col("_lng")).otherwise(F.col("_tlng")).alias("p_lng"),
    ).filter(F.col("p_lat").isNotNull() & F.col("p_lng").isNotNull())


def planned_stations_nearby(sales: DataFrame, amenities: DataFrame, k: int = 10, within_m: float = 5000.0) -> DataFrame:
    """For each block, the ``k`` nearest planned stations, only those within 5 km when any is.

    The exact k-nearest search returns the k nearest overall; when the
    nearest is within 5 km, the within-5-km ones are a prefix of that list.
    """
    pts = block_points(sales).withColumn("pid", F.xxhash64("town", "block", "street_name"))
    stations = amenities.filter(
        (F.col("kind") == "planned_station") & F.col("lat").isNotNull() & F.col("lng").isNotNull()
        & ~F.isnan("lat") & ~F.isnan("lng")
    ).select("kind", F.col("name").alias("t_name"), F.col("lat").alias("t_lat"), F.col("lng").alias("t_lng"), "line", "opening_year")
    near = spatial.nearest_k(pts.select("pid", "p_lat", "p_lng"), stations, k=k)
    near = near.withColumn("distance_m", F.col("dist_km") * 1000.0)
    first = near.groupBy("pid").agg(F.min("distance_m").alias("_d0"))
    near = near.join(first, "pid").withColumn("within_5km", F.col("_d0") <= F.lit(within_m))
    kept = near.filter(~F.col("within_5km") | (F.col("distance_m") <= F.lit(within_m)))
    out = kept.join(pts.select("pid", "town", "block", "street_name"), "pid")
    return out.select(
        "town", "block", "street_name", F.col("rank").cast("int").alias("rank"), F.col("t_name").alias("station"),
        "line", "opening_year", "distance_m", "within_5km",
    )


# ---------------------------------------------------------------------- jobs


def _amenities(spark, tables_dir):
    from resalekit.sources.tables import read_table

    return read_table(spark, tables_dir, "amenities", with_order=True)


def amenity_reference_load_job(spark, tables_dir: str) -> DataFrame:
    return amenity_reference_load(_amenities(spark, tables_dir)).select("kind", "name", "lat", "lng", "rank", "canonical_name")


def ranked_school_matching_job(spark, tables_dir: str) -> DataFrame:
    return ranked_school_matching(_amenities(spark, tables_dir))


def pending_geocode_classes_job(spark, tables_dir: str) -> DataFrame:
    from resalekit.sources.tables import Tables

    t = Tables(spark, tables_dir)
    return pending_geocode_classes(t.resale_prices, t.geocode_cache, t.geocode_failures)


def block_attributes_job(spark, tables_dir: str) -> DataFrame:
    from resalekit.sources.tables import Tables

    return block_attributes(Tables(spark, tables_dir).resale_prices)


def town_amenity_profile_job(spark, tables_dir: str) -> DataFrame:
    return town_amenity_profile(block_attributes_job(spark, tables_dir))


def street_amenity_profile_job(spark, tables_dir: str) -> DataFrame:
    return street_amenity_profile(block_attributes_job(spark, tables_dir))


def planned_stations_nearby_job(spark, tables_dir: str) -> DataFrame:
    from resalekit.sources.tables import Tables

    return planned_stations_nearby(Tables(spark, tables_dir).resale_prices, _amenities(spark, tables_dir))
