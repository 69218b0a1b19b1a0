"""Connected components of a graph given as a table of links, and of fingerprints that differ in few bits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from churnlens.llm.tables import stored


def _smallest_neighbour(links: DataFrame) -> DataFrame:
    """``links`` (a, b) with the smallest of a and all its b as column ``low``."""
    low = links.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("low"))
    return links.join(low, "a")


def connected_components(links: DataFrame) -> DataFrame:
    """Each linked node with the smallest node it can reach, from links (a, b) in either direction.

    Alternates the two star operations of MapReduce component search: every node
    first hands its larger neighbours, then its smaller ones, to the smallest
    node it knows.  The number of links never grows, and rounds grow with the
    logarithm of a component's size, also for long chains.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = stored(links, "component_links")
    before = None
    while True:
        both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _smallest_neighbour(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        small = _smallest_neighbour(large.distinct())
        small = small.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b")).union(
            small.select("a", F.col("low").alias("b")))
        links = stored(small.where("a <> b").distinct(), "component_links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return (links.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(links.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct())


def _within(a: str, b: str, distance: int) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b))) <= distance


def groups_within(distinct: DataFrame, keys: Column, distance: int) -> DataFrame:
    """For distinct 64-bit fingerprints (column ``fp``), those with links and their group (node, component).

    Fingerprints that differ in at most ``distance`` bits are linked; ``keys`` is an
    array of which any two such fingerprints share an element.

    A large set of near copies shares its keys.  It is first chained along the
    sorted fingerprints of each key; after that only fingerprints outside a key's
    largest group are compared with the rest, so pairs inside a group are never
    listed.
    """
    by_key = W.partitionBy("key")
    shared = stored(distinct.select("fp", F.explode(keys).alias("key"))
                    .withColumn("previous", F.lag("fp").over(by_key.orderBy("fp")))
                    .withColumn("next", F.lead("fp").over(by_key.orderBy("fp")))
                    .where("previous is not null or next is not null").drop("next"), "fingerprint_keys")
    chained = connected_components(
        shared.where(_within("fp", "previous", distance)).select(F.col("fp").alias("a"), F.col("previous").alias("b")))

    placed = stored(shared.select("key", "fp").join(chained.withColumnRenamed("node", "fp"), "fp", "left")
                    .select("key", "fp", F.coalesce("component", "fp").alias("component")), "fingerprint_keys")
    sizes = placed.groupBy("key", "component").count()
    largest = (sizes.groupBy("key").agg(F.max(F.struct("count", "component")).alias("m"), F.count("*").alias("n"))
               .where("n > 1").select("key", F.col("m.component").alias("largest")))
    mixed = placed.join(largest, "key")
    outside = mixed.where("component <> largest").select("key", F.col("fp").alias("fp2"), F.col("component").alias("component2"))
    across = (mixed.join(outside, "key").where((F.col("component") != F.col("component2")) & _within("fp", "fp2", distance))
              .select(F.col("component").alias("a"), F.col("component2").alias("b")))
    merged = connected_components(across)
    return stored(
        chained.select("node", "component").union(merged.select("node", F.col("node").alias("component"))).distinct()
        .join(merged.select(F.col("node").alias("component"), F.col("component").alias("top")), "component", "left")
        .select("node", F.coalesce("top", "component").alias("component")).distinct(), "fingerprint_groups")
