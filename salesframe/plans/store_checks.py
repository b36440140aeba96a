"""Integrity reports over the store tables and validation of contact-form submissions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesframe.functions.money import ORDER_STATUSES
from salesframe.functions.text import strip
from salesframe.operators.integrity import (
    union_all,
    duplicate_keys,
    missing_parents,
    null_counts,
    rule_violations,
)
from salesframe.sources.store import StoreTables, read_contacts, read_store

STORE_TABLE_NAMES = ("store_customers", "catalog_products", "store_orders", "order_lines")


def _named(t: StoreTables) -> dict[str, DataFrame]:
    return dict(zip(STORE_TABLE_NAMES, (t.customers, t.products, t.orders, t.items)))


def null_violations(t: StoreTables) -> DataFrame:
    """Null count of every (required) column of the four store tables, zeros included."""
    return union_all([null_counts(df, name) for name, df in _named(t).items()])


def duplicate_key_violations(t: StoreTables) -> DataFrame:
    """Key values held by more than one row: customer id and email, product, order and item ids."""
    return union_all([
        duplicate_keys(t.customers, "store_customers", "customer_id"),
        duplicate_keys(t.customers, "store_customers", "email"),
        duplicate_keys(t.products, "catalog_products", "product_id"),
        duplicate_keys(t.orders, "store_orders", "order_id"),
        duplicate_keys(t.items, "order_lines", "order_item_id"),
    ])


def domain_violations(t: StoreTables, statuses: tuple[str, ...] = ORDER_STATUSES) -> DataFrame:
    """Rows breaking a value rule: negative prices, non-positive quantities, unknown statuses."""
    return union_all([
        rule_violations(t.products, "catalog_products", "product_price", "product_id", "unit_price",
                        F.col("unit_price") >= 0),
        rule_violations(t.orders, "store_orders", "order_status", "order_id", "status",
                        F.col("status").isin(*statuses)),
        rule_violations(t.items, "order_lines", "item_quantity", "order_item_id", "quantity",
                        F.col("quantity") > 0),
        rule_violations(t.items, "order_lines", "item_price", "order_item_id", "unit_price",
                        F.col("unit_price") >= 0),
    ])


def orphan_violations(t: StoreTables) -> DataFrame:
    """Orders without a customer, and items without an order or a catalog product."""
    return union_all([
        missing_parents(t.orders, "store_orders", "customer_id", "order_id", t.customers, "customer_id"),
        missing_parents(t.items, "order_lines", "order_id", "order_item_id", t.orders, "order_id", few_children=True),
        missing_parents(t.items, "order_lines", "product_id", "order_item_id", t.products, "product_id"),
    ])


# Well-formed email after trimming: one or more characters that are neither white
# space nor '@', then '@', then such characters, a dot, and such characters.
EMAIL_PATTERN = r"(?U)^[^\s@]+@[^\s@]+\.[^\s@]+$"

NAME_REQUIRED = "Name is required"
INVALID_EMAIL = "Invalid email address"
MESSAGE_REQUIRED = "Message cannot be empty"


def validate_contacts(messages: DataFrame) -> DataFrame:
    """Per submission: every failed rule, in form order, and whether it is valid.

    Fields are trimmed of Unicode white space; a null field counts as empty.
    """
    name = F.coalesce(strip("name"), F.lit(""))
    email = F.coalesce(strip("email"), F.lit(""))
    message = F.coalesce(strip("message"), F.lit(""))
    errors = F.array_compact(F.array(
        F.when(F.length(name) == 0, F.lit(NAME_REQUIRED)),
        F.when(~email.rlike(EMAIL_PATTERN), F.lit(INVALID_EMAIL)),
        F.when(F.length(message) == 0, F.lit(MESSAGE_REQUIRED)),
    ))
    return messages.select("message_id", errors.alias("errors")).select(
        "message_id", (F.size("errors") == 0).alias("valid"), "errors")


def run_null_violations(spark: SparkSession, base: str) -> DataFrame:
    return null_violations(read_store(spark, base))


def run_duplicate_key_violations(spark: SparkSession, base: str) -> DataFrame:
    return duplicate_key_violations(read_store(spark, base))


def run_domain_violations(spark: SparkSession, base: str) -> DataFrame:
    return domain_violations(read_store(spark, base))


def run_orphan_violations(spark: SparkSession, base: str) -> DataFrame:
    return orphan_violations(read_store(spark, base))


def run_contact_validation(spark: SparkSession, base: str) -> DataFrame:
    return validate_contacts(read_contacts(spark, base))
