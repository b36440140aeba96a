"""Stable assignment of documents to shards by jump consistent hashing.

A key's shard follows from the key and the number of shards alone; no ring or directory is
kept. When a shard is appended, only the rows that the new shard takes move.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesframe.llm.tables import read_rows, running_totals, shuffled_range

SHARDS = 16

#: A key makes about ln(shards) jumps. More than this many has a chance below 1e-50 even for 2^31 shards.
MOST_JUMPS = 128


def jump_shard(key: Column, shards: int) -> Column:
    """The shard (0 to ``shards`` - 1) of ``key``, a bigint column; a null key counts as one more key.

    The key seeds a sequence of uniform draws. From shard b, draw u leads to shard
    floor((b + 1) / u); the last one below ``shards`` keeps the key. The draws are hashes of
    (key, draw number), since a multiplying generator would overflow under ANSI arithmetic.
    """
    if shards < 1:
        raise ValueError("at least one shard is needed")
    draws = F.sequence(F.lit(1), F.lit(min(shards, MOST_JUMPS)))

    def jump(state: Column, draw: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, draw), 33) + 1) / F.lit(float(1 << 31))
        target = F.floor((state["next"] + 1) / uniform)
        going = state["next"] < shards
        return F.struct(
            F.when(going, state["next"]).otherwise(state["shard"]).alias("shard"),
            F.when(going, F.greatest(target, state["next"] + 1)).otherwise(state["next"]).alias("next"))

    start = F.struct(F.lit(0).cast("bigint").alias("shard"), F.lit(0).cast("bigint").alias("next"))
    return F.aggregate(draws, start, jump, lambda state: state["shard"].cast("int"))


def assign_shards(docs: DataFrame, shards: int = SHARDS, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Give each document its shard, its gap-free slot in the shard and its shard after growth by one.

    Returns ``key``, ``size`` (UTF-8 bytes plus 1), ``text_crc32``, ``law`` (always ``key``),
    ``shard``, ``slot`` (from 0) and ``grown_shard``. A null text has no bytes. Rows with equal or
    null keys share a shard and get slots of their own, numbered in as many tasks as their texts differ. Other columns are left out; an empty
    table gives an empty result.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    placed = docs.select(
        F.col(key),
        (F.octet_length(content) + 1).cast("bigint").alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.lit("key").alias("law"),
        jump_shard(F.col(key).cast("bigint"), shards).alias("shard"),
        jump_shard(F.col(key).cast("bigint"), shards + 1).alias("grown_shard"),
        shuffled_range(F.xxhash64(F.col(key), F.col(text), F.lit("slot"))).alias("range"),
        F.lit(1).cast("bigint").alias("one"))
    numbered = running_totals(placed, ["shard"], "range", [key, "text_crc32"], "one", "slot")
    return numbered.select(key, "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def run_document_shards(spark: SparkSession, base: str) -> DataFrame:
    """Shards of all documents, for balanced readers that keep their files when the fleet grows."""
    return assign_shards(read_rows(spark, base, "documents", "doc_id", "text"))
