"""Connected components of a graph held in a DataFrame.

Rounds of star contraction: every node's neighbours are joined to the
smallest id among them until each component is one star around its smallest
node.  Minima are pre-aggregated before each shuffle and each round is
written to shared storage, so neither a hub nor a lost executor repeats
earlier rounds.  No edge reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.sinks.tables import write_version


def connected_components(edges: DataFrame, source: str = "src", target: str = "dst") -> DataFrame:
    """``(node, component)`` for every node that has an edge to another node;
    the component is named by its smallest node.  Edges with a null end,
    loops and repeated edges change nothing."""
    stars = (edges.where(F.col(source) != F.col(target))
             .select(F.greatest(source, target).alias("src"), F.least(source, target).alias("dst"))
             .distinct())
    stars = write_version(stars, "components")
    before = None
    while (now := _fingerprint(stars)) != before:
        stars = write_version(_small_star(_large_star(stars)), "components")
        before = now
    centres = stars.select(F.col("dst").alias("node"), F.col("dst").alias("component")).distinct()
    return stars.select(F.col("src").alias("node"), F.col("dst").alias("component")).union(centres)


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("src", "dst"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    """Join each node's larger neighbours to the smallest of the node and its
    neighbours."""
    both = edges.union(edges.select("dst", "src"))
    low = both.groupBy("src").agg(F.min("dst").alias("low")).select(
        "src", F.least("src", "low").alias("low"))
    return (both.where("dst > src").join(low, "src")
            .select(F.col("dst").alias("src"), F.col("low").alias("dst")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Join each node and its smaller neighbours to the smallest of them."""
    low = edges.groupBy("src").agg(F.min("dst").alias("low"))
    hops = (edges.join(low, "src").where("dst > low")
            .select(F.col("dst").alias("src"), F.col("low").alias("dst")))
    return hops.union(low.select("src", F.col("low").alias("dst"))).distinct()
