"""Jobs that write the store tables: reload from the invoice export, status updates and
cascading deletes. Every write goes to a new table version (see ``sources.versioned``)."""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesframe.operators.integrity import count_violating_rows, observe_rows, union_all
from salesframe.operators.ordering import by_key
from salesframe.plans.invoice_normalize import (
    CANCELLED,
    COMPLETED,
    derive_customers,
    derive_order_items,
    derive_orders,
    derive_products,
    usable_line_rows,
)
from salesframe.plans.retail_reports import publish_report_views
from salesframe.session import checkpoint_dir, work_dir
from salesframe.sources.store import (
    CUSTOMERS_SCHEMA,
    ORDER_ITEMS_SCHEMA,
    ORDERS_SCHEMA,
    PRODUCTS_SCHEMA,
    StoreTables,
    read_invoice_lines,
    read_store,
)
from salesframe.sources.versioned import VersionedTables

INGEST_REPORT_SCHEMA = "table_name string, rows bigint, violating_rows bigint, loaded boolean"


#: Value rules of the normalized tables. Every column must have a value.
RULES = {
    "customers": [],
    "products": ["unit_price >= 0"],
    "orders": [f"status IN ('{COMPLETED}', '{CANCELLED}')"],
    "order_items": ["quantity > 0", "unit_price >= 0"],
}

#: Columns without repeated values.
UNIQUE = {"customers": ["customer_id", "email"], "products": ["product_id"], "orders": ["order_id"], "order_items": ["order_item_id"]}

#: Columns that name a row of another table, by its first column.
REFERENCES = {
    "orders": {"customer_id": "customers"},
    "order_items": {"order_id": "orders", "product_id": "products"},
}

#: References whose parents each have few rows. A customer or product can be hot, an order isn't.
FEW_CHILDREN = ("order_id",)


def validate_staged(tables: dict[str, DataFrame], counts: dict[str, dict[str, int]]) -> dict[str, tuple[int, int]]:
    """Row count and constraint-violating row count of each staged table.

    ``counts`` holds what was observed while the tables were written, so that only the key columns are read
    again. A table with broken rows is read whole, since a row with several faults counts once.
    """
    checks = []
    for name, df in tables.items():
        references = REFERENCES.get(name, {})
        keys = dict.fromkeys([*UNIQUE[name], *references])
        whole = counts[name]["broken"] > 0
        check = count_violating_rows(df if whole else df.select(*keys), unique=UNIQUE[name], rules=[F.expr(rule) for rule in RULES[name]] if whole else [],
                                     references=[(column, tables[parent], column) for column, parent in references.items()], few_children=FEW_CHILDREN)
        checks.append(check.select(F.lit(name).alias("table_name"), "violating_rows"))
    # One job: the one-row checks are independent branches of one union.
    return {r["table_name"]: (counts[r["table_name"]]["rows"], r["violating_rows"]) for r in union_all(checks).collect()}


def ingest_invoices(raw: DataFrame, store: VersionedTables) -> DataFrame:
    """Normalize the export, stage the four tables as a new version, validate them while they
    are written and by their staged keys, and commit them together only when no row violates a constraint.

    Returns one row per table: rows, violating rows and whether the version was loaded.
    Only these counts reach the driver; a rejected version stays uncommitted and the
    previous tables remain the current ones.
    """
    spark = raw.sparkSession
    checkpoint_dir(spark)
    # Dealt by order, whose lines are few, each aggregation sorts a small part of the lines in a task.
    lines = by_key(usable_line_rows(raw), "order_id").checkpoint(eager=True)
    tables = normalize_invoices_from_lines(lines)
    version = store.new_version()
    observed = {name: observe_rows(df, [F.expr(rule) for rule in RULES[name]]) for name, df in tables.items()}
    store.stage(version, {name: df for name, (df, _) in observed.items()})
    staged = {name: store.read(name, version) for name in tables}
    counts = validate_staged(staged, {name: observation.get for name, (_, observation) in observed.items()})
    loaded = all(bad == 0 for _, bad in counts.values())
    if loaded:
        store.commit(version, list(tables))
    rows = [(name, n, bad, loaded) for name, (n, bad) in counts.items()]
    return spark.createDataFrame(rows, INGEST_REPORT_SCHEMA)


def current_store(store: VersionedTables) -> StoreTables:
    """The tables of the newest committed load; four empty tables before the first."""
    schemas = {"customers": CUSTOMERS_SCHEMA, "products": PRODUCTS_SCHEMA, "orders": ORDERS_SCHEMA,
               "order_items": ORDER_ITEMS_SCHEMA}
    version = store.current_version()
    return StoreTables(*[store.read(name, version) if version else store.spark.createDataFrame([], schema)
                         for name, schema in schemas.items()])


def refresh_store(raw: DataFrame, store: VersionedTables) -> tuple[DataFrame, DataFrame]:
    """Load the export, all four tables or none, and publish the report views over the current tables.

    Returns the load's row counts per table and the row counts of the views. After a refused load the
    views show the tables as they were.
    """
    load = ingest_invoices(raw, store)
    return load, publish_report_views(current_store(store))


def normalize_invoices_from_lines(lines: DataFrame) -> dict[str, DataFrame]:
    """The four tables, parents first, from already-usable lines."""
    return {
        "customers": derive_customers(lines),
        "products": derive_products(lines),
        "orders": derive_orders(lines),
        "order_items": derive_order_items(lines),
    }


class WriteResult(NamedTuple):
    version: str
    table: DataFrame
    affected: dict[str, int]


STATUS_UPDATE_QUERY = """
SELECT order_id, customer_id, order_date,
       CASE WHEN status = :from_status AND order_date < :before THEN :to_status ELSE status END AS status
FROM {orders}
"""


def update_order_status(orders: DataFrame, store: VersionedTables, from_status: str, to_status: str,
                        before: dt.date) -> WriteResult:
    """Set ``to_status`` on orders whose status is exactly ``from_status`` and date is before
    ``before``. Parameters are bound as values. Writes the whole table as a new version and
    reports the number of rows changed."""
    spark = orders.sparkSession
    updated = spark.sql(STATUS_UPDATE_QUERY, args={"from_status": from_status, "to_status": to_status,
                                                   "before": before}, orders=orders)
    changed = (orders.filter((F.col("status") == F.lit(from_status)) & (F.col("order_date") < F.lit(before)))
               .count()) if from_status != to_status else 0
    version = store.publish({"orders": updated})
    return WriteResult(version, store.read("orders", version), {"orders": changed})


def cascade_delete_orders(orders: DataFrame, items: DataFrame, store: VersionedTables,
                          status: str = CANCELLED) -> WriteResult:
    """Delete orders whose status is exactly ``status`` and every item referencing them.

    Both tables are written together as one new version; items of unknown orders remain.
    """
    doomed = orders.filter(F.col("status") == F.lit(status))
    kept_orders = orders.filter(~F.coalesce(F.col("status") == F.lit(status), F.lit(False)))
    kept_items = items.join(doomed.select("order_id").distinct(), "order_id", "left_anti").select(*items.columns)
    version = store.publish({"orders": kept_orders, "order_items": kept_items})
    new_orders = store.read("orders", version)
    new_items = store.read("order_items", version)
    affected = {"orders": orders.count() - new_orders.count(), "order_items": items.count() - new_items.count()}
    return WriteResult(version, new_items, affected)


def run_retail_ingest(spark: SparkSession, base: str) -> DataFrame:
    store = VersionedTables(spark, work_dir(spark, "store"))
    return ingest_invoices(read_invoice_lines(spark, base), store)


def run_store_refresh(spark: SparkSession, base: str) -> DataFrame:
    """Load the audited export into a new store, print the rows per table and return the monthly sales."""
    store = VersionedTables(spark, work_dir(spark, "store"))
    load, _ = refresh_store(read_invoice_lines(spark, base, "audited_invoice_lines"), store)
    load.show(truncate=False)
    return spark.table("monthly_sales")


def run_order_status_update(spark: SparkSession, base: str) -> DataFrame:
    store = VersionedTables(spark, work_dir(spark, "orders-update"))
    result = update_order_status(read_store(spark, base).orders, store, "pending", "cancelled",
                                 dt.date(2025, 6, 1))
    print(f"orders changed: {result.affected['orders']}")
    return result.table


def run_cascade_delete_orders(spark: SparkSession, base: str) -> DataFrame:
    t = read_store(spark, base)
    store = VersionedTables(spark, work_dir(spark, "orders-delete"))
    result = cascade_delete_orders(t.orders, t.items, store)
    print(f"deleted: {result.affected['orders']} orders, {result.affected['order_items']} items")
    return result.table
