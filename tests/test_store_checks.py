"""Integrity reports against SQL, contact validation on made-up submissions, and versioned writes."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from helpers import assert_same_rows, duck
from salesframe.operators.integrity import count_violating_rows, missing_parents
from salesframe.plans import store_checks as C
from salesframe.plans import store_checks_sql as S
from salesframe.plans import store_jobs as J
from salesframe.sources.store import CONTACT_MESSAGES_SCHEMA, read_store
from salesframe.sources.versioned import VersionedTables

CHECKS = ["null_violations", "duplicate_key_violations", "domain_violations", "orphan_violations",
          "contact_validation"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", CHECKS)
def test_check_matches_sql(spark, data_root, folder, name):
    base = os.path.join(data_root, folder)
    assert_same_rows(getattr(C, f"run_{name}")(spark, base), duck(base), getattr(S, f"{name.upper()}_SQL"))


def test_contact_rules(spark):
    t = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    # Made-up submissions, not real people.
    rows = [(1, t, "Ann", "ann@example.test", "Hi"), (2, t, " \t　", "ann@example", "Hi"),
            (3, t, "Bo", "a@@b.test", None), (4, t, "Cy", "a b@c.test", " "), (5, t, None, None, None),
            (6, t, "Di", " DI@EXAMPLE.TEST ", "ok")]
    got = {r["message_id"]: (r["valid"], r["errors"])
           for r in C.validate_contacts(spark.createDataFrame(rows, CONTACT_MESSAGES_SCHEMA)).collect()}
    assert got[1] == (True, []) and got[6] == (True, [])
    assert got[2] == (False, ["Name is required", "Invalid email address"])
    assert got[3] == (False, ["Invalid email address", "Message cannot be empty"])
    assert got[5][1] == ["Name is required", "Invalid email address", "Message cannot be empty"]


def test_versioned_tables_commit_only_valid_versions(spark, scratch_dir):
    store = VersionedTables(spark, scratch_dir)
    assert store.current_version() is None
    first = store.publish({"a": spark.range(3)})
    staged = store.new_version()
    store.stage(staged, {"a": spark.range(10)})   # never committed
    assert store.current_version() == first and store.read("a").count() == 3


def test_ingest_reports_and_refuses_invalid_load(spark, sf0001, scratch_dir):
    from salesframe.sources.store import read_invoice_lines
    store = VersionedTables(spark, scratch_dir)
    report = {r["table_name"]: r for r in J.ingest_invoices(read_invoice_lines(spark, sf0001), store).collect()}
    assert list(report) == ["customers", "products", "orders", "order_items"]
    loaded = {r["loaded"] for r in report.values()}
    assert len(loaded) == 1
    assert (loaded == {True}) == all(r["violating_rows"] == 0 for r in report.values())
    assert (store.current_version() is not None) == (loaded == {True})


def test_status_update_and_cascade_delete(spark, sf001, scratch_dir):
    t = read_store(spark, sf001)
    result = J.update_order_status(t.orders, VersionedTables(spark, scratch_dir + "/u"), "pending", "cancelled",
                                   dt.date(2025, 6, 1))
    assert result.table.count() == t.orders.count()
    assert result.table.filter("status = 'pending' and order_date < '2025-06-01'").count() == 0
    assert result.affected["orders"] == t.orders.filter("status = 'pending' and order_date < '2025-06-01'").count()
    deleted = J.cascade_delete_orders(t.orders, t.items, VersionedTables(spark, scratch_dir + "/d"))
    cancelled = t.orders.filter("status = 'cancelled'").select("order_id")
    assert deleted.table.join(cancelled, "order_id").count() == 0
    assert deleted.table.count() == t.items.join(cancelled, "order_id", "left_anti").count()
    assert deleted.affected["orders"] == cancelled.count()


def test_ingest_commits_a_clean_export(spark, scratch_dir):
    from salesframe.sources.store import INVOICE_LINES_SCHEMA
    t = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    # Made-up export lines with nothing to reject or refuse.
    rows = [(1, "500", "A1", "Mug", "2", "2024-01-02 10:00:00", "1.50", "17.0", "UK", t),
            (2, "500", "B2", "Cup", "1", "2024-01-02 10:00:00", "2.00", "17.0", "UK", t),
            (3, "C501", "A1", "Mug", "-1", "2024-01-03 10:00:00", "1.50", "18.0", "FR", t),
            (3, "C501", "A1", "Mug", "-1", "2024-01-03 10:00:00", "1.50", "18.0", "FR", t)]
    store = VersionedTables(spark, scratch_dir)
    report = {r["table_name"]: r for r in J.ingest_invoices(spark.createDataFrame(rows, INVOICE_LINES_SCHEMA),
                                                           store).collect()}
    assert all(r["loaded"] for r in report.values()) and all(r["violating_rows"] == 0 for r in report.values())
    assert [report[n]["rows"] for n in ("customers", "products", "orders", "order_items")] == [2, 2, 2, 3]
    assert store.current_version() is not None
    assert sorted((r["order_id"], r["product_id"], r["quantity"]) for r in store.read("order_items").collect()) == [
        ("500", "A1", 2), ("500", "B2", 1), ("C501", "A1", 1)]


def test_items_meet_their_orders_in_all_partitions(spark):
    items = spark.createDataFrame([(1, "a", "x"), (2, "b", "x"), (3, "c", "y"), (3, "a", "y")], "order_item_id long, order_id string, product_id string")
    orders = spark.createDataFrame([("a",), ("b",)], "order_id string")
    missing = missing_parents(items, "items", "order_id", "order_item_id", orders, "order_id", few_children=True)
    checked = count_violating_rows(items, unique=["order_item_id"], references=[("order_id", orders, "order_id")], few_children=("order_id",))
    assert [(r["row_key"], r["missing_value"]) for r in missing.collect()] == [("3", "c")]
    assert checked.first().asDict() == {"rows": 4, "violating_rows": 2}
    for df in (missing, checked):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin [order_id" in plan and "REPARTITION_BY_NUM" in plan


def test_orphans_are_found_without_sending_orders_to_every_task(spark, sf0001):
    plan = C.orphan_violations(read_store(spark, sf0001))._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [order_id" in plan
