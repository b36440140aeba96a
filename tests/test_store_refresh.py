"""Loading an export whole or not at all, and splitting the store into accepted and rejected rows."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows, duck
from salesframe.plans.store_jobs import refresh_store, run_store_refresh
from salesframe.plans.store_jobs_sql import STORE_REFRESH_SQL
from salesframe.plans.store_quarantine import quarantine_store, run_store_quarantine
from salesframe.plans.store_quarantine_sql import STORE_QUARANTINE_SQL
from salesframe.sources.store import (
    CUSTOMERS_SCHEMA,
    INVOICE_LINES_SCHEMA,
    ORDER_ITEMS_SCHEMA,
    ORDERS_SCHEMA,
    PRODUCTS_SCHEMA,
    StoreTables,
)
from salesframe.sources.versioned import VersionedTables

DAY = dt.date(2024, 3, 5)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_refresh_and_quarantine_match_sql(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    assert_same_rows(run_store_refresh(spark, base), duck(base), STORE_REFRESH_SQL)
    assert_same_rows(run_store_quarantine(spark, base), duck(base), STORE_QUARANTINE_SQL)


def test_an_overlarge_number_is_a_violation(spark, scratch_dir):
    # Made-up export lines: a quantity beyond the items' type, and a price beyond that of products and items.
    at = dt.datetime(2024, 3, 6, tzinfo=dt.timezone.utc)
    lines = [(1, "500", "9", "Cup", "3000000000", "2024-03-05 10:00:00", "1.50", "17", "UK", at),
             (2, "501", "10", "Jug", "1", "2024-03-05 10:00:00", "100000000000", "17", "UK", at)]
    store = VersionedTables(spark, scratch_dir + "/store")
    load, _ = refresh_store(spark.createDataFrame(lines, INVOICE_LINES_SCHEMA), store)
    assert {tuple(r) for r in load.collect()} == {
        ("customers", 1, 0, False), ("products", 2, 1, False), ("orders", 2, 0, False), ("order_items", 2, 2, False)}


def test_an_empty_export_loads_empty_tables(spark, scratch_dir):
    load, _ = refresh_store(spark.createDataFrame([], INVOICE_LINES_SCHEMA), VersionedTables(spark, scratch_dir + "/store"))
    assert [tuple(r)[1:] for r in load.collect()] == [(0, 0, True)] * 4


def test_rejection_passes_from_parents_to_children(spark, scratch_dir):
    # Made-up rows: b and c share an email, product q has a negative price.
    people = [(i, "", "", mail, DAY, "UK") for i, mail in (("a", "a@x.test"), ("a", "a@x.test"), ("b", "b@x.test"), ("c", "b@x.test"))]
    products = [("p", "Cup", "UK", Decimal("1")), ("q", "Fee", "UK", Decimal("-1"))]
    orders = [("1", "a", DAY, "completed"), ("2", "b", DAY, "completed"), ("3", "z", DAY, "pending"), ("4", "a", DAY, "Completed")]
    items = [(1, "1", "p", 1, Decimal("1")), (2, "1", "q", 1, Decimal("1")), (3, "2", "p", 1, Decimal("1")),
             (4, "9", "q", 1, Decimal("1")), (5, "9", "p", 0, Decimal("1")), (6, "4", "p", 1, Decimal("1"))]
    t = StoreTables(spark.createDataFrame(people, CUSTOMERS_SCHEMA), spark.createDataFrame(products, PRODUCTS_SCHEMA),
                    spark.createDataFrame(orders, ORDERS_SCHEMA), spark.createDataFrame(items, ORDER_ITEMS_SCHEMA))
    store = VersionedTables(spark, scratch_dir + "/accepted")
    got = {(r[0], r[1]): r[2] for r in quarantine_store(t, store, scratch_dir + "/quarantine").collect()}
    assert got == {
        ("store_customers", "b"): "broken_rule", ("store_customers", "c"): "broken_rule", ("catalog_products", "q"): "broken_rule",
        ("store_orders", "2"): "rejected_parent", ("store_orders", "3"): "missing_parent", ("store_orders", "4"): "broken_rule",
        ("order_lines", "2"): "rejected_parent", ("order_lines", "3"): "rejected_parent", ("order_lines", "4"): "missing_parent",
        ("order_lines", "5"): "broken_rule", ("order_lines", "6"): "rejected_parent"}
    kept = StoreTables(*[store.read(n) for n in ("store_customers", "catalog_products", "store_orders", "order_lines")])
    assert [x.count() for x in kept] == [1, 1, 1, 1]
    assert quarantine_store(kept, VersionedTables(spark, scratch_dir + "/again"), scratch_dir + "/none").count() == 0
    assert spark.read.parquet(scratch_dir + "/quarantine/order_lines").filter(F.col("quantity") == 0).count() == 1
