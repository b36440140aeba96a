"""Profiling aggregates for wide tables: overview, describe, cardinality, histograms,
kernel densities and correlations.

Every statistic is an aggregation that combines partially before its shuffle.
Per-column results are computed in one pass over a (column, value) unpivot or a
single multi-column aggregate, then laid out one row per column. Exact quantiles
put only the values near them in order, instead of buffering a column's values in one task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesframe.operators.ordering import gap_free_ids, prefix_sums
from salesframe.sources.files import quoted

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """Exact duplicate rows kept once (nulls compare equal)."""
    return df.dropDuplicates()


def trim_column_names(df: DataFrame) -> DataFrame:
    return df.toDF(*[c.strip() for c in df.columns])


def text_columns(df: DataFrame, exclude: tuple[str, ...] = ()) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType) and f.name not in exclude]


def numeric_columns(df: DataFrame, exclude: tuple[str, ...] = ()) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES) and f.name not in exclude]


def columns_matching(df: DataFrame, token: str) -> list[str]:
    """Columns whose name contains ``token`` in any case, in table order."""
    return [c for c in df.columns if token.lower() in c.lower()]


def unpivot_values(df: DataFrame, columns: list[str], value_type: str = "string") -> DataFrame:
    """(column_name, value) pairs for the given columns, nulls included."""
    cast = df.select(*[F.col(quoted(c)).cast(value_type).alias(c) for c in columns])
    return cast.unpivot([], [quoted(c) for c in columns], "column_name", "value")


def _stack_one_row(one: DataFrame, names: list[str], fields: list[str], out_names: list[str]) -> DataFrame:
    """Turn a one-row aggregate with columns ``<name>__<field>`` into one row per name."""
    cells = [x for n in names for x in (F.lit(n), *[F.col(quoted(f"{n}__{f}")) for f in fields])]
    return one.select(F.stack(F.lit(len(names)), *cells).alias("column_name", *out_names))


def table_overview(df: DataFrame) -> DataFrame:
    """Per column: 1-based position, simple type name, table row count and non-null count."""
    one = df.agg(F.count(F.lit(1)).alias("__rows"), *[F.count(F.col(quoted(c))).alias(f"{c}__nn") for c in df.columns])
    stacked = _stack_one_row(one, df.columns, ["nn"], ["non_null"])
    meta = df.sparkSession.createDataFrame(
        [(f.name, i + 1, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)],
        "column_name string, position int, data_type string")
    rows = one.select(F.col("__rows").alias("rows"))
    return (meta.join(stacked.crossJoin(rows), "column_name")  # one row per column
            .select("column_name", "position", "data_type", "rows", F.col("non_null").cast("long")))


def value_counts(df: DataFrame, column: str, dropna: bool = False) -> DataFrame:
    """Frequency of each value of ``column``; nulls form their own group unless dropped."""
    src = df.filter(F.col(column).isNotNull()) if dropna else df
    return src.groupBy(column).agg(F.count(F.lit(1)).alias("count"))


def column_value_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, value, count) for every non-null value of every listed column."""
    return (unpivot_values(df, columns).filter(F.col("value").isNotNull())
            .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count")))


def column_cardinality(df: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct non-null values per column (exact)."""
    return (column_value_counts(df, columns).groupBy("column_name")
            .agg(F.count(F.lit(1)).alias("distinct_values")))


def describe_categorical(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per text column: non-null count, distinct count, most frequent value (ties: smallest) and its count."""
    counts = column_value_counts(df, columns)
    summary = counts.groupBy("column_name").agg(
        F.sum("count").alias("n"),
        F.count(F.lit(1)).alias("distinct_values"),
        F.min_by("value", F.struct((-F.col("count")).alias("c"), F.col("value").alias("v"))).alias("top"),
        F.max("count").alias("freq"),
    )
    # Columns with no non-null value still get a row.
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return names.join(summary, "column_name", "left").select(
        "column_name", F.coalesce("n", F.lit(0)).cast("long").alias("n"),
        F.coalesce("distinct_values", F.lit(0)).cast("long").alias("distinct_values"), "top",
        F.col("freq").cast("long").alias("freq"))


def categorical_levels(df: DataFrame, columns: list[str]) -> DataFrame:
    """Every distinct non-null value of each column with a code 0, 1, ... in code-point order.

    Codes come from one distributed numbering of all (column, level) pairs, shifted by
    each column's first number, so no column's levels have to meet in one task.
    """
    levels = (unpivot_values(df, columns).filter(F.col("value").isNotNull())
              .select("column_name", F.col("value").alias("level")).distinct())
    numbered = gap_free_ids(levels, ["column_name", "level"], "_id")
    first = numbered.groupBy("column_name").agg(F.min("_id").alias("_first"))
    return numbered.join(first, "column_name").select(
        "column_name", "level", (F.col("_id") - F.col("_first")).cast("int").alias("code"))


#: A sketch's rank error, as a share of the values.
SKETCH_ERROR = 1e-3


def exact_quantiles(df: DataFrame, columns: list[str], probabilities: tuple[float, ...]) -> DataFrame:
    """Linearly interpolated quantiles (position q * (n - 1) of the ascending non-null values).

    A sketch gives two values that surely lie around each wanted position. One pass then counts what lies below
    them and each distinct value in between, and only those few are put in order. Columns without values have no rows.
    """
    names = {str(i): c for i, c in enumerate(columns)}
    margins = [(max(q - 3 * SKETCH_ERROR, 0.0), min(q + 3 * SKETCH_ERROR, 1.0)) for q in probabilities]
    numbers = df.select(*[F.col(quoted(c)).cast("double").alias(i) for i, c in names.items()])
    found = numbers.agg(*[agg for i in names for agg in (
        F.count(i).alias(f"n{i}"), F.min(i).alias(f"low{i}"), F.max(i).alias(f"high{i}"),
        F.percentile_approx(i, [p for pair in margins for p in pair], int(1 / SKETCH_ERROR)).alias(f"around{i}"))]).first()
    brackets = []  # one for each column and probability
    for i, name in names.items():
        for k, (q, margin) in enumerate(zip(probabilities, margins, strict=True)):
            if found[f"n{i}"]:
                low, high = found[f"around{i}"][2 * k:2 * k + 2]
                few = found[f"n{i}"] * SKETCH_ERROR < 2  # the margin is less than two values wide
                brackets.append((len(brackets), i, name, float(q), q * (found[f"n{i}"] - 1), found[f"low{i}"] if few or margin[0] == 0 else low,
                                 found[f"high{i}"] if few or margin[1] == 1 else high))
    spark = df.sparkSession
    wanted = spark.createDataFrame(brackets, "pick int, number string, column_name string, q double, pos double, low double, high double")
    near = numbers.unpivot([], [*names], "number", "value").join(F.broadcast(wanted), "number").filter("value <= high")
    below = F.lit(float("-inf"))  # all values below the bracket are one row, ahead of the others
    counts = near.groupBy("pick", F.when(F.col("value") < F.col("low"), below).otherwise(F.col("value")).alias("value")).agg(
        F.count(F.lit(1)).alias("cnt"))
    ranked = prefix_sums(counts, ["value"], ["cnt"], group="pick").join(F.broadcast(wanted), "pick")

    def at(rank: Column) -> Column:
        here = (rank >= F.col("cnt_before")) & (rank < F.col("cnt_before") + F.col("cnt"))
        return F.max(F.when(here, F.col("value")))

    sides = ranked.groupBy("column_name", "q", "pos").agg(at(F.floor("pos")).alias("lower"), at(F.ceil("pos")).alias("upper"))
    return sides.select("column_name", "q", (F.col("lower") + (F.col("pos") - F.floor("pos")) * (F.col("upper") - F.col("lower"))).alias("value"))


def describe_numeric(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per numeric column: n, mean, sample standard deviation, min, exact quartiles, max."""
    one = df.agg(*[agg for c in columns for agg in (
        F.count(F.col(quoted(c))).alias(f"{c}__n"), F.avg(F.col(quoted(c)).cast("double")).alias(f"{c}__mean"),
        F.stddev_samp(F.col(quoted(c)).cast("double")).alias(f"{c}__sd"),
        F.min(F.col(quoted(c)).cast("double")).alias(f"{c}__min"), F.max(F.col(quoted(c)).cast("double")).alias(f"{c}__max"))])
    moments = _stack_one_row(one, columns, ["n", "mean", "sd", "min", "max"], ["n", "mean", "stddev", "min", "max"])
    quart = exact_quantiles(df, columns, (0.25, 0.5, 0.75))
    wide = quart.groupBy("column_name").pivot("q", [0.25, 0.5, 0.75]).agg(F.first("value"))
    wide = wide.toDF("column_name", "q25", "q50", "q75")
    return moments.join(wide, "column_name", "left").select(
        "column_name", F.col("n").cast("long"), "mean",
        F.when(F.col("n") >= 2, F.col("stddev")).alias("stddev"), "min", "q25", "q50", "q75", "max")


def approx_quartiles(df: DataFrame, columns: list[str], probabilities=(0.25, 0.5, 0.75),
                     accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles from mergeable sketches; rank error at most n / accuracy."""
    one = df.agg(*[F.percentile_approx(F.col(c).cast("double"), list(probabilities), accuracy).alias(c)
                   for c in columns])
    rows = one.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("values")) for c in columns])).alias("s"))
    return rows.select("s.column_name", F.posexplode("s.values").alias("i", "value")).select(
        "column_name", F.element_at(F.array(*[F.lit(float(q)) for q in probabilities]), F.col("i") + 1)
        .alias("quantile"), "value")


def _edge(i: Column) -> Column:
    """Lower edge of bin ``i`` given columns ``lo`` and ``w``."""
    return F.col("lo") + i * F.col("w")


def histogram(df: DataFrame, column: str, bins: int = 30) -> DataFrame:
    """Equal-width bins from min to max of the non-null values; the last bin holds the maximum.

    A constant column is widened by 0.5 on each side. Empty bins are listed with 0.
    Bin membership follows the edge test ``lower <= v < upper`` exactly.
    """
    values = df.select(F.col(column).cast("double").alias("v")).filter(F.col("v").isNotNull())
    bounds = values.agg(F.min("v").alias("lo0"), F.max("v").alias("hi0")).select(
        F.when(F.col("lo0") == F.col("hi0"), F.col("lo0") - 0.5).otherwise(F.col("lo0")).alias("lo"),
        F.when(F.col("lo0") == F.col("hi0"), F.col("hi0") + 0.5).otherwise(F.col("hi0")).alias("hi"),
    ).withColumn("w", (F.col("hi") - F.col("lo")) / bins)
    b = F.floor((F.col("v") - F.col("lo")) / F.col("w"))
    fixed = (F.when(F.col("v") < _edge(b), b - 1)
             .when(F.col("v") >= _edge(b + 1), b + 1).otherwise(b))
    binned = (values.crossJoin(F.broadcast(bounds))  # one-row bounds
              .select(F.least(F.greatest(fixed, F.lit(0)), F.lit(bins - 1)).cast("int").alias("bin"))
              .groupBy("bin").agg(F.count(F.lit(1)).alias("accounts")))
    spine = df.sparkSession.range(bins).select(F.col("id").cast("int").alias("bin"))
    return (spine.crossJoin(bounds)
            .join(binned, "bin", "left")
            .select("bin", (F.col("lo") + F.col("bin") * F.col("w")).alias("lower"),
                    (F.col("lo") + (F.col("bin") + 1) * F.col("w")).alias("upper"),
                    F.coalesce("accounts", F.lit(0)).cast("long").alias("accounts")))


def kde_by_group(df: DataFrame, value: str, group: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density of ``value`` per ``group`` on an even grid of ``points`` points.

    Bandwidth h = s * n^(-1/5) (s the sample deviation); the grid runs from min - 3h to
    max + 3h. Groups with fewer than two values or no variance give no rows. Values are
    reduced to distinct (group, value, count) rows before meeting the grid, so the work
    grows with the number of distinct values, not rows.
    """
    vals = df.select(F.col(group).alias("grp"), F.col(value).cast("double").alias("v")).filter(
        F.col("grp").isNotNull() & F.col("v").isNotNull())
    stats = (vals.groupBy("grp").agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("v").alias("s"),
                                     F.min("v").alias("lo"), F.max("v").alias("hi"))
             .filter((F.col("n") >= 2) & (F.col("s") > 0))
             .withColumn("h", F.col("s") * F.pow(F.col("n").cast("double"), -0.2)))
    grid = (stats.crossJoin(df.sparkSession.range(points).select(F.col("id").cast("int").alias("point")))
            .withColumn("x", F.col("lo") - 3 * F.col("h")
                        + F.col("point") * ((F.col("hi") + 3 * F.col("h")) - (F.col("lo") - 3 * F.col("h")))
                        / (points - 1)))
    distinct = vals.groupBy("grp", "v").agg(F.count(F.lit(1)).alias("cnt"))
    # The grid is groups x points rows (a label has a handful of groups).
    kernel = F.col("cnt") * F.exp(-F.pow(F.col("x") - F.col("v"), 2) / (2 * F.pow(F.col("h"), 2)))
    dens = (distinct.join(F.broadcast(grid), "grp")
            .groupBy("grp", "point", "x", "n", "h").agg(F.sum(kernel).alias("k")))
    return dens.select(F.col("grp").alias(group), "point", "x",
                       (F.col("k") / (F.col("n") * F.col("h") * F.lit(math.sqrt(2 * math.pi)))).alias("density"))


def co_moments(df: DataFrame, columns: list[str]) -> DataFrame:
    """Sums for every ordered pair of columns (numbered a and b) over the rows where both have a value.

    Returns n, sum_a, square_a and product, of the values' distances from their column's mean. A task multiplies
    blocks of its rows and keeps one matrix for each sum, so the plan doesn't grow with the number of columns.
    """
    numbers = df.select(*[F.col(quoted(c)).cast("double").alias(str(i)) for i, c in enumerate(columns)])
    means = [mean or 0.0 for mean in numbers.agg(*[F.avg(c) for c in numbers.columns]).first()] if columns else []

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((4, len(means), len(means)))
        for batch in batches:
            values = np.column_stack([column.to_numpy(zero_copy_only=False) for column in batch.columns]).astype(float) - means
            given = ~np.column_stack([column.is_null().to_numpy(zero_copy_only=False) for column in batch.columns])
            values = np.where(given, values, 0)
            given = given.astype(float)
            sums += [given.T @ given, values.T @ given, (values * values).T @ given, values.T @ values]
        a, b = (index.ravel() for index in np.indices(sums.shape[1:]))
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int32()), pa.array(b, pa.int32()), *map(pa.array, sums.reshape(4, -1))],
                                         ["a", "b", "n", "sum_a", "square_a", "product"])

    parts = numbers.mapInArrow(multiply, "a int, b int, n double, sum_a double, square_a double, product double")
    return parts.groupBy("a", "b").agg(*[F.sum(c).alias(c) for c in ("n", "sum_a", "square_a", "product")])


def correlation_matrix(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson correlation of every ordered column pair over rows where both are present.

    Null when either column has no variance on those rows (beyond rounding) or fewer than two rows exist.
    """
    sums = co_moments(df, columns)
    other = sums.select(F.col("a").alias("b"), F.col("b").alias("a"), F.col("sum_a").alias("sum_b"), F.col("square_a").alias("square_b"))
    pairs = sums.join(other, ["a", "b"]).filter("n >= 2")  # a row for each pair of columns

    def spread(side: str) -> Column:
        around = F.col(f"square_{side}") - F.col(f"sum_{side}") * F.col(f"sum_{side}") / F.col("n")
        return F.when(around > 1e-12 * F.col(f"square_{side}"), around)

    together = F.col("product") - F.col("sum_a") * F.col("sum_b") / F.col("n")
    found = pairs.select("a", "b", F.when(F.col("a") == F.col("b"), F.when(spread("a").isNotNull(), 1.0)).otherwise(
        together / F.sqrt(spread("a") * spread("b"))).alias("correlation"))
    names = df.sparkSession.createDataFrame([(i, j, a, b) for i, a in enumerate(columns) for j, b in enumerate(columns)],
                                            "a int, b int, name_a string, name_b string")
    return names.join(found, ["a", "b"], "left").select(F.col("name_a").alias("column_a"), F.col("name_b").alias("column_b"), "correlation")


def top_values(counts: DataFrame, value: str, count: str, k: int) -> DataFrame:
    """The ``k`` most frequent values (ties by value ascending) with rank 1..k."""
    top = counts.orderBy(F.col(count).desc(), F.col(value).asc()).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(F.col(count).desc(), F.col(value).asc())))
