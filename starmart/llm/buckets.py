"""Groups of similar items from locality-sensitive buckets."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.components import connected_components
from starmart.llm.shared import materialise
from starmart.operators.skew import join_groups

#: Factor by which the members compared with all others of their bucket grow from round to round.
GROWTH = 64


def _ordered(pairs: DataFrame) -> DataFrame:
    """Distinct pairs ``a`` < ``b`` of different ids."""
    return pairs.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _unsettled(members: DataFrame, groups: DataFrame) -> DataFrame:
    """The members of buckets that hold several groups, with their ``group`` and the bucket's size ``n``."""
    named = members.join(groups.toDF("id", "group"), "id", "left").select(
        "key", "id", F.coalesce("group", "id").alias("group"))
    mixed = named.groupBy("key").agg(F.min("group").alias("low"), F.max("group").alias("high"),
                                     F.count(F.lit(1)).alias("n")).where("low <> high")
    return materialise(join_groups(named, mixed.select("key", "n"), ["key"], "inner"), "unsettled")


def _pivots(members: DataFrame, count: int) -> DataFrame:
    """Up to ``count`` members of each bucket, those first that meet the most others in all buckets."""
    reach = members.groupBy("id").agg(F.sum("n").alias("reach"))
    slot = F.when(F.col("n") <= count, F.xxhash64("id")).otherwise(F.pmod(F.xxhash64("id", "key"), F.lit(count)))
    best = F.max_by(F.struct("id", "group"), F.struct("reach", F.xxhash64("id"))).alias("best")
    drawn = members.join(reach, "id").groupBy("key", slot.alias("slot")).agg(best)
    return materialise(drawn.select("key", F.col("best.id").alias("pivot"), F.col("best.group").alias("pivot_group")),
                       "pivots")


def groups_in_buckets(bands: DataFrame, similar: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Connected components (``node``, ``component``) of similar ids that share a ``key``.

    ``bands`` has ``id`` and ``key``; ``similar`` returns those of the pairs
    ``a``, ``b`` that are to be linked.  Each bucket's members are first
    compared with one of them, which settles most buckets.  Those that still
    hold several groups go on with further members, until every two members
    have been compared or are linked through others.
    """
    bucket = Window.partitionBy("key")
    crowded = materialise(
        bands.select("key", "id", F.min("id").over(bucket).alias("a"), F.max("id").over(bucket).alias("b"))
        .where("a <> b").select("key", "id", "a"), "crowded")
    compared = materialise(_ordered(crowded.select("a", F.col("id").alias("b"))), "pairs")
    groups, count = connected_components(similar(compared)), 1
    members = _unsettled(crowded.where("id <> a").select("key", "id").distinct(), groups)
    while not members.isEmpty():
        pivots = _pivots(members, count)
        met = join_groups(members, pivots, ["key"], "inner").where("group <> pivot_group")
        pairs = _ordered(met.select(F.col("id").alias("a"), F.col("pivot").alias("b")))
        pairs = materialise(pairs.join(compared, ["a", "b"], "left_anti"), "pairs")
        compared = compared.union(pairs)
        links = materialise(similar(pairs), "similar-pairs")
        groups = groups if links.isEmpty() else connected_components(groups.union(links))
        count *= GROWTH
        rest = members.join(pivots.select("key", F.col("pivot").alias("id")), ["key", "id"], "left_anti")
        members = _unsettled(rest.select("key", "id"), groups)
    return groups
