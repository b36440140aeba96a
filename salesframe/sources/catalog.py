"""Catalog tables for the store and parameterized queries over them.

``create_store_tables`` makes the namespace and the four typed tables if they do
not exist (running it again changes nothing). Spark's Parquet tables do not
enforce keys or checks; the constraint queries in ``operators.integrity`` stand
in for them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesframe.sources.files import create_table
from salesframe.sources.store import CUSTOMERS_SCHEMA, ORDER_ITEMS_SCHEMA, ORDERS_SCHEMA, PRODUCTS_SCHEMA

STORE_TABLES = {
    "customers": CUSTOMERS_SCHEMA,
    "products": PRODUCTS_SCHEMA,
    "orders": ORDERS_SCHEMA,
    "order_items": ORDER_ITEMS_SCHEMA,
}

COLUMN_COMMENTS = {
    "order_items": {"unit_price": "price captured on the order; revenue is quantity times this price"},
}


def create_store_tables(spark: SparkSession, namespace: str, location: str | None = None) -> list[str]:
    """Create the namespace and the four store tables if missing; returns the table names."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace}{where}")
    names = []
    for table, schema in STORE_TABLES.items():
        name = f"{namespace}.{table}"
        create_table(spark, name, schema, COLUMN_COMMENTS.get(table))
        names.append(name)
    return names


def parameterized_query(spark: SparkSession, sql: str, params: dict | None = None, **frames: DataFrame) -> DataFrame:
    """Run ``sql`` with ``:name`` markers bound as values (never spliced into the text) and
    ``{name}`` placeholders naming DataFrames."""
    return spark.sql(sql, args=params or {}, **frames)
