"""Order-dependent building blocks that stay distributed.

* ``first_non_null``: the first non-null value per group by an explicit position.
* ``gap_free_ids``: ids 1..n in a global sort order without a single-partition window.
* ``sequence_within_key``: per-key running totals, numbering, lag and lead that split
  a hot key into chunks instead of sending all of its rows to one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesframe.session import checkpoint_dir


def by_range(df: DataFrame, keys: list, partitions: int | None = None) -> DataFrame:
    """Range-partition on ``keys``; without an explicit count the shuffle's partition count is
    used and adaptive execution may merge adjacent small ranges (order is kept)."""
    return df.repartitionByRange(partitions, *keys) if partitions else df.repartitionByRange(*keys)


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def by_key(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition on ``keys`` into the session's full number of shuffle partitions.

    Adaptive execution merges partitions by their compressed bytes. Short, repetitive rows compress so
    well that millions of them would meet in one task; with a set number each task keeps its share.
    """
    return df.repartition(shuffle_partitions(df), *keys)


def first_non_null(value: Column | str, position: Column | str) -> Column:
    """Aggregate: the value with the smallest position among rows where the value is not null.

    Deterministic whatever the partitioning, unlike ``first``; null when every value is null.
    """
    v = F.col(value) if isinstance(value, str) else value
    p = F.col(position) if isinstance(position, str) else position
    return F.min_by(v, F.when(v.isNotNull(), p))


def gap_free_ids(df: DataFrame, order_by: list[str], id_col: str, partitions: int | None = None) -> DataFrame:
    """Number rows 1..n in ascending ``order_by`` order (text compared by code point).

    Rows are range-partitioned on the sort key and sorted inside each partition;
    a row's position inside its partition comes from ``monotonically_increasing_id``
    (partition index in the upper bits, row index in the lower 33), and is shifted
    by the row counts of all earlier partitions. Only one count per partition
    reaches the small offset window, so no task holds more than its own range.
    The sort key should be unique for the numbering to be reproducible.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    # Range boundaries are sampled; checkpointing fixes the partitioning and the
    # in-partition positions once, so the counts and the rows always agree, also
    # after a lost executor.
    tagged = (by_range(df, order_by, partitions)
              .sortWithinPartitions(*order_by)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_local", F.monotonically_increasing_id()
                          - F.shiftleft(F.col("_part").cast("long"), 33) + 1)
              .checkpoint(eager=True))
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"))
    # One row per range partition: bounded by the partition count, not the data.
    numbered = tagged.join(F.broadcast(offsets), "_part")
    return numbered.withColumn(id_col, (F.col("_local") + F.col("_offset")).cast("long")).drop(
        "_part", "_local", "_offset")


def sequence_within_key(df: DataFrame, key: str, chunk: str, order_by: list[str], *,
                        running_sum: tuple[str, str] | None = None,
                        number: str | None = None,
                        previous: tuple[str, str] | None = None,
                        following: tuple[str, str] | None = None) -> DataFrame:
    """Per-key sequence metrics computed chunk by chunk.

    Rows of each ``key`` are ordered by ``order_by``, whose first column is
    ``chunk`` (for example a date). Windows run per (key, chunk), so a key with a
    huge share of the rows is spread over many tasks; per-chunk summaries (a few
    rows per key and chunk) are then combined in a per-key window to carry totals,
    counts and neighbour values across chunk boundaries.

    ``running_sum=(src, out)``: SQL running sum of ``src`` (nulls add nothing; null
    while every value so far is null). ``number``: 1-based position. ``previous=(src,
    out)``: value of ``src`` on the preceding row. ``following=(src, out)``: value of
    ``src`` on the next row.
    """
    w = Window.partitionBy(key, chunk).orderBy(*order_by)
    local_cols = {"_local_n": F.row_number().over(w)}
    if running_sum:
        local_cols["_local_sum"] = F.sum(running_sum[0]).over(
            w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    if previous:
        local_cols["_local_prev"] = F.lag(previous[0]).over(w)
    if following:
        local_cols["_local_next"] = F.lead(following[0]).over(w)
    local = df.withColumns(local_cols)

    order_struct = F.struct(*order_by)
    aggs = [F.count(F.lit(1)).alias("_chunk_n")]
    if running_sum:
        aggs.append(F.sum(running_sum[0]).alias("_chunk_sum"))
    if previous:
        aggs.append(F.max_by(previous[0], order_struct).alias("_chunk_last"))
    if following:
        aggs.append(F.min_by(following[0], order_struct).alias("_chunk_first"))
    chunks = df.groupBy(key, chunk).agg(*aggs)

    wc = Window.partitionBy(key).orderBy(chunk)
    before = wc.rowsBetween(Window.unboundedPreceding, -1)
    carry = [F.col(key), F.col(chunk), F.col("_chunk_n"),
             F.coalesce(F.sum("_chunk_n").over(before), F.lit(0)).alias("_prior_n")]
    if running_sum:
        carry.append(F.sum("_chunk_sum").over(before).alias("_prior_sum"))
    if previous:
        carry.append(F.lag("_chunk_last").over(wc).alias("_prev_chunk_last"))
    if following:
        carry.append(F.lead("_chunk_first").over(wc).alias("_next_chunk_first"))
    carried = chunks.select(*carry)

    out = local.join(carried, [key, chunk])
    result = {}
    if running_sum:
        src_type = dict(df.dtypes)[running_sum[0]]
        total = F.when(F.col("_local_sum").isNull() & F.col("_prior_sum").isNull(), F.lit(None)).otherwise(
            F.coalesce(F.col("_local_sum"), F.lit(0)) + F.coalesce(F.col("_prior_sum"), F.lit(0)))
        target = "decimal(38,2)" if src_type.startswith("decimal") else src_type
        result[running_sum[1]] = total.cast(target)
    if number:
        result[number] = (F.col("_local_n") + F.col("_prior_n")).cast("int")
    if previous:
        result[previous[1]] = F.when(F.col("_local_n") == 1, F.col("_prev_chunk_last")).otherwise(
            F.col("_local_prev"))
    if following:
        result[following[1]] = F.when(F.col("_local_n") == F.col("_chunk_n"), F.col("_next_chunk_first")).otherwise(
            F.col("_local_next"))
    out = out.withColumns(result)
    return out.drop(*[c for c in out.columns if c.startswith("_")])


def prefix_sums(df: DataFrame, order_by: list, sums: list[str], group: str | None = None,
                partitions: int | None = None) -> DataFrame:
    """Add ``<col>_before`` for each column in ``sums``: the total of that column over the rows
    that come strictly before this row in ``order_by`` order (within ``group`` when given).

    Rows are range-partitioned on (group, order) and checkpointed; each range partition
    adds its own running sums, and per-partition totals (a few rows per partition)
    carry the offsets, so no group has to fit in one task. The order key should be
    unique within a group (for example after a ``groupBy`` on it).
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    keys = ([F.col(group)] if group else []) + [F.col(c) if isinstance(c, str) else c for c in order_by]
    tagged = (by_range(df, keys, partitions).sortWithinPartitions(*keys)
              .withColumn("_part", F.spark_partition_id())
              .checkpoint(eager=True))
    part_keys = ["_part"] + ([group] if group else [])
    totals = tagged.groupBy(*part_keys).agg(*[F.sum(c).alias(f"_t_{c}") for c in sums])
    before_parts = Window.partitionBy(*([group] if group else [])).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = totals.select(*part_keys, *[
        F.coalesce(F.sum(f"_t_{c}").over(before_parts), F.lit(0)).alias(f"_o_{c}") for c in sums])
    local = Window.partitionBy(*part_keys).orderBy(*order_by).rowsBetween(Window.unboundedPreceding, -1)
    with_local = tagged.withColumns({
        f"_l_{c}": F.coalesce(F.sum(c).over(local), F.lit(0)) for c in sums})
    # One offset row per (range partition, group): bounded by the partition count times the groups.
    joined = with_local.join(F.broadcast(offsets), part_keys)
    out = joined.withColumns({f"{c}_before": F.col(f"_l_{c}") + F.col(f"_o_{c}") for c in sums})
    return out.drop("_part", *[f"_l_{c}" for c in sums], *[f"_o_{c}" for c in sums])
