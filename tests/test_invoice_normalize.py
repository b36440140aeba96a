"""Invoice normalization against SQL, and the edge cases of the export built as small rows."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows, duck
from salesframe.plans import invoice_normalize as N
from salesframe.plans import invoice_normalize_sql as S
from salesframe.sources.store import INVOICE_LINES_SCHEMA, read_invoice_lines
from salesframe.streaming.invoices import _daily_partials

DERIVED = {
    "normalized_customers": N.derive_customers,
    "normalized_products": N.derive_products,
    "normalized_orders": N.derive_orders,
    "normalized_order_items": N.derive_order_items,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(DERIVED))
def test_derived_tables_match_sql(spark, data_root, folder, name):
    base = os.path.join(data_root, folder)
    df = DERIVED[name](N.usable_line_rows(read_invoice_lines(spark, base)))
    assert_same_rows(df, duck(base), getattr(S, f"{name.upper()}_SQL"))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rejected_lines_match_sql(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    df = N.rejected_lines(read_invoice_lines(spark, base)).select("line_id", "reason")
    assert_same_rows(df, duck(base), S.REJECTED_INVOICE_LINES_SQL)


T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def lines(spark, rows):
    full = [(i, inv, code, desc, qty, date, price, cust, country, T0) for i, inv, code, desc, qty, date, price, cust, country in rows]
    return spark.createDataFrame(full, INVOICE_LINES_SCHEMA)


@pytest.fixture(scope="module")
def export(spark):
    # Made-up export lines covering padding, cancellations, junk values and repeats.
    return lines(spark, [
        (1, " 500 ", "9", None, "2", "2024-03-05 10:00:00", "1.005", "17.0", None),
        (2, "500", "10", "Mug, \"big\"", "3", "2024-03-04T09:30", "2.00", "17.0", " UK "),
        (3, "500", "9", "Cup", "-1", "2024-03-05 11:00:00", "9.99", "18.0", "FR"),
        (4, "C501", "9", "Cup", "-5", "2024-03-06 10:00:00", "1.00", "12345.5", "DE"),
        (5, "c501", "9", "Cup", "1", "2024-03-06 10:00:00", "1.00", "12344.5", "DE"),
        (6, "502", "10", "x", "1O", "2024-03-06 10:00:00", "1.00", "17.0", "DE"),
        (7, "502", "10", "x", "0", "2024-03-06 10:00:00", "1.00", "17.0", "DE"),
        (8, "502", "10", "x", "1", "2024-02-30 10:00:00", "1.00", "17.0", "DE"),
        (9, "502", "10", "x", "1", "2024-03-06 10:00:00", "£2.10", "17.0", "DE"),
        (10, "502", "10", "x", "1", "2024-03-06 10:00:00", "1.00", "", "DE"),
        (11, None, "10", "x", "1", "2024-03-06 10:00:00", "1.00", "17.0", "DE"),
        (12, "502", "  ", "x", "1", "2024-03-06 10:00:00", "1.00", "17.0", "DE"),
        (2, "500", "10", "Mug, \"big\"", "3", "2024-03-04T09:30", "2.00", "17.0", " UK "),
        (13, "500", "10", "Mug", "3", "2024-03-04T09:30", "3.00", "17.0", "UK"),
    ])


def test_rejection_reasons_in_order(export):
    got = {r["line_id"]: r["reason"] for r in N.rejected_lines(export).collect()}
    assert got == {6: "bad_quantity", 7: "zero_quantity", 8: "bad_invoice_date", 9: "bad_price",
                   10: "missing_customer", 11: "missing_invoice", 12: "missing_stock_code"}


def test_customers_round_half_even_and_first_country(export):
    rows = {r["customer_id"]: r for r in N.derive_customers(N.usable_line_rows(export)).collect()}
    assert set(rows) == {"17", "18", "12346", "12344"}
    assert rows["17"]["country"] == " UK " and rows["17"]["signup_date"] == dt.date(2024, 3, 4)
    assert rows["17"]["email"] == "customer-17@retail.local" and rows["17"]["first_name"] == ""


def test_orders_status_from_upper_case_prefix(export):
    rows = {r["order_id"]: r for r in N.derive_orders(N.usable_line_rows(export)).collect()}
    assert rows["C501"]["status"] == "cancelled" and rows["c501"]["status"] == "completed"
    assert rows["500"]["customer_id"] == "17" and rows["500"]["order_date"] == dt.date(2024, 3, 4)


def test_items_sum_absolute_quantities_and_number_in_text_order(export):
    rows = [tuple(r) for r in N.derive_order_items(N.usable_line_rows(export)).orderBy("order_item_id").collect()]
    assert rows[0] == (1, "500", "10", 6, Decimal("2.00"))   # lines 2 and 13 add up; first price kept
    assert rows[1] == (2, "500", "9", 3, Decimal("1.01"))    # |2| + |-1|; 1.005 rounds half up
    assert [r[0] for r in rows] == list(range(1, len(rows) + 1))
    assert [r[1] for r in rows] == sorted(r[1] for r in rows)


def test_products_first_non_null_description(export):
    rows = {r["product_id"]: r for r in N.derive_products(N.usable_line_rows(export)).collect()}
    assert rows["9"]["product_name"] == "Cup" and rows["9"]["category"] == "FR"


def test_quality_summary_counts(export):
    rows = {r["column_name"]: r for r in N.export_quality_summary(export).collect()}
    assert rows["quantity"]["unparseable"] == 1 and rows["price"]["unparseable"] == 1
    assert rows["invoice_date"]["unparseable"] == 1 and rows["customer_id"]["missing"] == 1
    assert rows["invoice"]["padded"] == 1 and rows["stock_code"]["missing"] == 1
    assert rows["invoice"]["lines"] == 13


def test_quality_summary_spreads_lines_over_all_partitions(export):
    plan = N.export_quality_summary(export)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(line_id" in plan and "REPARTITION_BY_NUM" in plan


def test_approx_cardinality_within_five_percent(spark, sf001):
    raw = read_invoice_lines(spark, sf001)
    approx = {r[0]: r[1] for r in N.approx_column_cardinality(raw).collect()}
    for col in N.RAW_COLUMNS:
        exact = raw.select(col).dropna().distinct().count()
        assert abs(approx[col] - exact) <= 0.05 * exact


def test_rejected_reasons_sum_to_rejected_lines(spark, sf0001):
    raw = read_invoice_lines(spark, sf0001)
    summary = N.rejected_reason_summary(raw)
    assert summary.groupBy().sum("lines").first()[0] == N.rejected_lines(raw).count()


def test_customer_revenue_counts_each_completed_line_once(spark, sf0001):
    raw = read_invoice_lines(spark, sf0001)
    lines = {r.line_id: r for r in N.usable_line_rows(raw).collect() if r.status == N.COMPLETED}
    want = {}
    for r in lines.values():
        want[r.customer_key] = want.get(r.customer_key, 0) + r.quantity_abs * r.price_num
    got = {r.customer_id: r.revenue for r in N.invoice_customer_revenue(raw).collect()}
    assert got.keys() == want.keys() and all(abs(got[k] - want[k]) <= 0.005 for k in want)


def test_revenue_keeps_tiny_prices_and_huge_quantities(spark):
    # Made-up export lines.
    at = dt.datetime(2024, 3, 6, tzinfo=dt.timezone.utc)
    lines = [(i, "500", "9", "Pin", "1", "2024-03-05 10:00:00", "0.0000004", "17", "UK", at) for i in range(1000)]
    lines.append((1000, "501", "9", "Pin", "1000000000000", "2024-03-05 10:00:00", "2.5", "18", "UK", at))
    raw = spark.createDataFrame(lines, INVOICE_LINES_SCHEMA)
    revenue = {r.customer_id: r.revenue for r in N.invoice_customer_revenue(raw).collect()}
    assert revenue == {"17": Decimal("0.0004"), "18": Decimal("2500000000000")}
    days = _daily_partials(raw).groupBy("invoice_day").agg(F.sum("revenue").alias("revenue")).collect()
    assert days[0].revenue == Decimal("2500000000000.0004")
