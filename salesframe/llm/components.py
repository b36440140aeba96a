"""Connected components of large link tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesframe.session import checkpoint_dir

#: Parts into which the links of a node are dealt when they meet the node's smallest neighbour.
SALTS = 16


def _meet(links: DataFrame, node: str, other: str, smallest: DataFrame) -> DataFrame:
    """Each link with ``least``, the smallest neighbour of its ``node``; a node's links are spread over tasks."""
    salted = links.withColumn("salt", F.pmod(F.xxhash64(other), F.lit(SALTS)).cast("int"))
    spread = smallest.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return salted.join(spread, (salted[node] == spread["node"]) & (salted["salt"] == spread["salt"])).select(
        links["high"], links["low"], "least")


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """The component of every linked node: ``node`` and ``component``, its smallest reachable node.

    ``links`` holds pairs of bigint nodes in either order; self-links, repeats and nulls are
    ignored, and nodes without links don't appear. Rounds of two steps re-link larger neighbours,
    then smaller ones, to the smallest neighbour until every node points at its component's
    smallest. Each round is checkpointed; only a count and a checksum reach the driver.
    """
    checkpoint_dir(links.sparkSession)
    edges = links.filter(F.col(left) != F.col(right)).select(
        F.greatest(left, right).alias("high"), F.least(left, right).alias("low")).distinct().checkpoint()
    state = None
    while True:
        both = edges.select(F.col("low").alias("node"), F.col("high").alias("next")).unionByName(
            edges.select(F.col("high").alias("node"), F.col("low").alias("next")))
        least = both.groupBy("node").agg(F.least("node", F.min("next")).alias("least"))
        edges = _meet(edges, "low", "high", least).select("high", F.col("least").alias("low")).distinct().checkpoint()
        least = edges.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least"))
        met = _meet(edges, "high", "low", least)
        edges = met.select("high", F.col("least").alias("low")).unionByName(
            met.filter("low != least").select(F.col("low").alias("high"), F.col("least").alias("low"))).distinct().checkpoint()
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if now == state:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
                edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())
        state = now
