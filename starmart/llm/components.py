"""Connected components of a link table, as DataFrame steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.shared import materialise
from starmart.operators.skew import join_groups


def _towards_smallest(links: DataFrame) -> DataFrame:
    """Per node, the smallest node among itself and its neighbours."""
    return links.groupBy("node").agg(F.least(F.col("node"), F.min("other")).alias("smallest"))


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = links.union(links.select("other", "node"))
    joined = join_groups(both, _towards_smallest(both), ["node"], "inner")
    return joined.where("other > node").select(F.col("other").alias("node"), F.col("smallest").alias("other"))


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    joined = join_groups(links, _towards_smallest(links), ["node"], "inner")
    return (joined.select(F.col("other").alias("node"), F.col("smallest").alias("other"))
            .union(joined.select("node", F.col("smallest").alias("other")))
            .where("node <> other"))


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` (the smallest node it reaches) for every linked node.

    ``links`` has two columns of the same orderable type; direction, repeats
    and links of a node to itself do not matter.  Stars contract in alternating
    rounds, each written to the shared folder, until no link changes.  Nodes
    that reach nothing but themselves are not returned.
    """
    a, b = links.columns
    links = materialise(
        links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other"))
        .where("node <> other").distinct(), "links")
    state = None
    while True:
        seen = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if seen == state or not seen[0]:
            return links.select("node", F.col("other").alias("component"))
        state = seen
        links = materialise(_small_star(_large_star(links).distinct()).distinct(), "links")
