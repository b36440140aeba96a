"""Readers of the text and embedding tables, and ordering helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Ranges of the hash space into which a group's rows are dealt before they are numbered.
HASH_RANGES = 1024


def read_rows(spark: SparkSession, base: str, name: str, *columns: str) -> DataFrame:
    """Columns of table ``name`` in folder ``base`` (all columns when none are named)."""
    df = spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")
    return df.select(*[df[c] for c in columns]) if columns else df


def shuffled_range(order: Column) -> Column:
    """The hash range (0 to ``HASH_RANGES`` - 1) that a shuffled position ``order`` falls into.

    The top bits decide, so ranges keep the order of an unsigned 64-bit hash.
    """
    return F.shiftrightunsigned(order, 64 - (HASH_RANGES - 1).bit_length()).cast("int")


def running_totals(df: DataFrame, group: list[str], chunk: str, order: list[str],
                   value: str, before: str) -> DataFrame:
    """Add ``before``: the sum of ``value`` over the earlier rows of the same ``group``.

    Rows follow each other by (``chunk``, ``order``). Totals run inside each chunk and one
    row per group and chunk carries them over, so a group that holds a third of all rows is
    spread over as many tasks as it has chunks. Null groups are groups like any other.
    """
    keys = [*group, chunk]
    local = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(*group).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    sums = df.groupBy(*keys).agg(F.sum(value).alias("__sum"))
    offsets = sums.select(*[F.col(k).alias(f"__k{i}") for i, k in enumerate(keys)],
                          F.coalesce(F.sum("__sum").over(earlier), F.lit(0)).alias("__offset"))
    placed = df.withColumn("__local", F.coalesce(F.sum(value).over(local), F.lit(0)))
    same = [placed[k].eqNullSafe(offsets[f"__k{i}"]) for i, k in enumerate(keys)]
    matched = same[0]
    for condition in same[1:]:
        matched = matched & condition
    return placed.join(offsets, matched).select(
        *[placed[c] for c in df.columns], (F.col("__local") + F.col("__offset")).alias(before))
