"""Connected components of a link table, computed with joins and aggregates only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablekit.session import materialize


def _lowest(links: DataFrame) -> DataFrame:
    return links.groupBy("u").agg(F.min("v").alias("low"))


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) for every node in a link, where component is the smallest node it reaches.

    Alternates two steps until nothing changes: first every node hands its lowest
    neighbour to its higher neighbours, then to its lower ones (large-star and
    small-star). The number of passes grows with the logarithm of the longest
    chain. Each pass is written to the shared folder, so the lineage stays short
    and a lost executor costs one pass. Links to oneself and null ends are ignored.
    """
    stars = materialize(links.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(), "links")
    before = None
    while True:
        state = stars.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(u, v))")).first()
        if state == before:
            return stars.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                stars.select(F.col("v").alias("node"), F.col("v").alias("component"))).distinct()
        before = state
        both = stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        up = both.join(_lowest(both), "u").where("v > u").select(
            F.col("v").alias("u"), F.least("u", "low").alias("v")).distinct()
        low = _lowest(up)
        down = up.join(low, "u").where("v <> low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        stars = materialize(down.unionByName(low.select("u", F.col("low").alias("v"))).distinct(), "links")
