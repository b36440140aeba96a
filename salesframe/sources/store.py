"""Typed schemas and readers for the store tables, the invoice export and the churn table.

Tables live as one Parquet dataset per name under a folder. Readers select the
declared columns only, so the scan reads just those columns and later filters on
stored columns reach the Parquet reader as pushed filters.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CUSTOMERS_SCHEMA = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("signup_date", T.DateType()),
    T.StructField("country", T.StringType()),
])

PRODUCTS_SCHEMA = T.StructType([
    T.StructField("product_id", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("unit_price", T.DecimalType(12, 2)),
])

ORDERS_SCHEMA = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("status", T.StringType()),
])

ORDER_ITEMS_SCHEMA = T.StructType([
    T.StructField("order_item_id", T.LongType()),
    T.StructField("order_id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("unit_price", T.DecimalType(12, 2)),
])

INVOICE_LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("invoice", T.StringType()),
    T.StructField("stock_code", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("quantity", T.StringType()),
    T.StructField("invoice_date", T.StringType()),
    T.StructField("price", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("exported_at", T.TimestampType()),
])

CONTACT_MESSAGES_SCHEMA = T.StructType([
    T.StructField("message_id", T.LongType()),
    T.StructField("submitted_at", T.TimestampType()),
    T.StructField("name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("message", T.StringType()),
])

_YES_NO = T.StringType()
SUBSCRIBER_SCHEMA = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("count", T.IntegerType()),
    T.StructField("country", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("zip_code", T.IntegerType()),
    T.StructField("lat_long", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("gender", T.StringType()),
    T.StructField("senior_citizen", _YES_NO),
    T.StructField("partner", _YES_NO),
    T.StructField("dependents", _YES_NO),
    T.StructField("tenure_months", T.IntegerType()),
    T.StructField("phone_service", _YES_NO),
    T.StructField("multiple_lines", _YES_NO),
    T.StructField("internet_service", T.StringType()),
    T.StructField("online_security", _YES_NO),
    T.StructField("online_backup", _YES_NO),
    T.StructField("device_protection", _YES_NO),
    T.StructField("tech_support", _YES_NO),
    T.StructField("streaming_tv", _YES_NO),
    T.StructField("streaming_movies", _YES_NO),
    T.StructField("contract", T.StringType()),
    T.StructField("paperless_billing", _YES_NO),
    T.StructField("payment_method", T.StringType()),
    T.StructField("monthly_charges", T.DoubleType()),
    T.StructField("total_charges", T.StringType()),
    T.StructField("churn_label", T.StringType()),
    T.StructField("churn_value", T.IntegerType()),
    T.StructField("churn_score", T.IntegerType()),
    T.StructField("cltv", T.IntegerType()),
    T.StructField("churn_reason", T.StringType()),
])

TABLE_SCHEMAS = {
    "store_customers": CUSTOMERS_SCHEMA,
    "catalog_products": PRODUCTS_SCHEMA,
    "store_orders": ORDERS_SCHEMA,
    "order_lines": ORDER_ITEMS_SCHEMA,
    "invoice_lines": INVOICE_LINES_SCHEMA,
    "audited_invoice_lines": INVOICE_LINES_SCHEMA,
    "contact_messages": CONTACT_MESSAGES_SCHEMA,
    "subscriber_accounts": SUBSCRIBER_SCHEMA,
}


class StoreTables(NamedTuple):
    """The four relational store tables: customers, products, orders and order items."""

    customers: DataFrame
    products: DataFrame
    orders: DataFrame
    items: DataFrame


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` from folder ``base`` with its declared columns and types."""
    schema = TABLE_SCHEMAS[name]
    df = spark.read.parquet(table_path(base, name))
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def read_store(spark: SparkSession, base: str) -> StoreTables:
    """The store tables as stored (no cleaning)."""
    return StoreTables(
        customers=read_table(spark, base, "store_customers"),
        products=read_table(spark, base, "catalog_products"),
        orders=read_table(spark, base, "store_orders"),
        items=read_table(spark, base, "order_lines"),
    )


def read_invoice_lines(spark: SparkSession, base: str, name: str = "invoice_lines") -> DataFrame:
    """The raw export, or one that was audited before (``audited_invoice_lines``)."""
    return read_table(spark, base, name)


def read_subscribers(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "subscriber_accounts")


def read_contacts(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "contact_messages")
