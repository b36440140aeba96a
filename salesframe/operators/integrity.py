"""Constraint checks as queries for the violating rows.

Parquet tables cannot enforce primary keys, NOT NULL or CHECK clauses, so each
constraint is a query: not-null counts (one aggregation pass), repeated keys
(grouped counts, combined partially before the shuffle), value rules (filters)
and missing parents (anti joins against the parent's distinct keys). Loaders
refuse to publish tables while any check finds rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from salesframe.operators.ordering import by_key
from salesframe.sources.files import quoted


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def null_counts(df: DataFrame, table_name: str, columns: list[str] | None = None) -> DataFrame:
    """One row per column: ``table_name, column_name, null_rows``. Empty text is not null."""
    cols = columns or df.columns
    one = df.agg(*[F.count_if(F.col(quoted(c)).isNull()).alias(c) for c in cols])
    counts = F.stack(F.lit(len(cols)), *[x for c in cols for x in (F.lit(c), F.col(quoted(c)))]).alias("column_name", "null_rows")
    return one.select(counts).select(F.lit(table_name).alias("table_name"), "column_name", F.col("null_rows").cast("long"))


def duplicate_keys(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """Non-null key values held by more than one row: ``table_name, key_column, key_value, occurrences``."""
    return (df.filter(F.col(key).isNotNull())
            .groupBy(key).agg(F.count(F.lit(1)).alias("occurrences"))
            .filter(F.col("occurrences") > 1)
            .select(F.lit(table_name).alias("table_name"), F.lit(key).alias("key_column"),
                    F.col(key).cast("string").alias("key_value"), "occurrences"))


def rule_violations(df: DataFrame, table_name: str, rule: str, row_key: str, value: str,
                    passes: Column) -> DataFrame:
    """Rows whose non-null ``value`` fails ``passes`` (a null value passes, as in a CHECK clause)."""
    return (df.filter(F.col(value).isNotNull() & ~passes)
            .select(F.lit(table_name).alias("table_name"), F.lit(rule).alias("rule"),
                    F.col(row_key).cast("string").alias("row_key"),
                    F.col(value).cast("string").alias("bad_value")))


def parent_keys(parent: DataFrame, parent_key: str, column: str, few_children: bool) -> DataFrame:
    """The keys of ``parent`` as ``column``, to be joined with the rows that refer to them.

    With ``few_children``, no parent has a large share of these rows, as an order has few of all items. Both sides
    then meet in the full number of shuffle partitions, so that a task sorts a small part of them (see ``by_key``).
    Spark judges a table by its compressed bytes and would send millions of such keys to every task, hence the hint.
    Otherwise adaptive execution stays free to split the rows of a hot parent.
    """
    keys = parent.select(F.col(parent_key).alias(column))
    return by_key(keys, column).hint("merge") if few_children else keys


def missing_parents(child: DataFrame, table_name: str, column: str, row_key: str,
                    parent: DataFrame, parent_key: str, few_children: bool = False) -> DataFrame:
    """Child rows whose non-null reference has no parent row (keys compared as exact text).

    ``few_children``: see ``parent_keys``.
    """
    parents = parent_keys(parent.filter(F.col(parent_key).isNotNull()), parent_key, column, few_children)
    return (child.filter(F.col(column).isNotNull())
            .join(parents, column, "left_anti")
            .select(F.lit(table_name).alias("table_name"), F.lit(column).alias("column_name"),
                    F.col(row_key).cast("string").alias("row_key"),
                    F.col(column).cast("string").alias("missing_value")))


def observe_rows(df: DataFrame, rules: list[Column] = ()) -> tuple[DataFrame, Observation]:
    """``df`` with an observation that counts, while it is written, its ``rows`` and those that are ``broken``.

    A row is broken if a column is null or a rule fails (null passes).
    """
    broken = reduce(lambda a, b: a | b, [F.col(quoted(c)).isNull() for c in df.columns] + [~F.coalesce(rule, F.lit(True)) for rule in rules])
    observation = Observation()
    return df.observe(observation, F.count(F.lit(1)).alias("rows"), F.count_if(broken).alias("broken")), observation


def count_violating_rows(df: DataFrame, *, unique: list[str] = (),
                         rules: list[Column] = (),
                         references: list[tuple[str, DataFrame, str]] = (),
                         few_children: tuple[str, ...] = ()) -> DataFrame:
    """One row, ``rows`` and ``violating_rows``: rows with a null column, a repeated value in a
    ``unique`` column, a failed rule (null passes) or a reference without parent.

    The rows that pass every check are counted and taken off the total. Parents are joined as they
    are stored, without reducing them to distinct keys, so that adaptive execution can split the
    rows of a hot parent. ``few_children`` names the reference columns without hot parents, see ``parent_keys``.
    """
    good = df
    for column in df.columns:
        good = good.filter(F.col(column).isNotNull())
    for rule in rules:
        good = good.filter(F.coalesce(rule, F.lit(True)))
    for column in unique:
        good = good.join(by_key(df.select(column).filter(F.col(column).isNotNull()), column).groupBy(column).count().filter("count > 1").select(column), column, "left_anti")
    for column, parent, parent_key in references:
        good = good.join(parent_keys(parent, parent_key, column, column in few_children), column, "left_semi")
    total = df.agg(F.count(F.lit(1)).alias("rows"))
    passed = good.agg(F.count(F.lit(1)).alias("passed"))
    return total.crossJoin(passed).select("rows", (F.col("rows") - F.col("passed")).alias("violating_rows"))  # one row each
