"""Connected components of a link table, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from resalekit.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Map each node of ``links`` (columns ``a``, ``b``) to the smallest node it can reach.

    Returns ``node`` and ``component`` for every node except those that are the
    smallest of their component. Each round joins nodes with the smallest neighbour
    they know, so a chain shortens by a constant factor; rounds end when the links
    no longer change. Nulls and self-links are ignored.
    """
    links = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    links = stored(links.where("u <> v").distinct(), "links")
    state = _state(links)
    while state[0]:
        both = links.union(links.select("v", "u"))
        nearest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(nearest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        nearest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(nearest, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = stored(small.union(nearest).distinct(), "links")
        before, state = state, _state(links)
        if before == state:
            break
    return links.select(F.col("u").alias("node"), F.col("v").alias("component"))


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v")), F.sum(F.pmod(F.xxhash64("v", "u"), F.lit(1 << 30)))).first())
