"""Customer scores and product pairs against SQL, and by hand on a few rows."""

from __future__ import annotations

import os

import pytest

from helpers import assert_same_rows, duck
from salesframe.plans import customer_reports as C
from salesframe.plans import customer_reports_sql as S
from salesframe.plans import invoice_jobs, invoice_normalize_sql


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reports_match_sql(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    assert_same_rows(C.run_customer_rfm(spark, base), duck(base), S.CUSTOMER_RFM_SQL)
    assert_same_rows(C.run_products_bought_together(spark, base), duck(base), S.PRODUCTS_BOUGHT_TOGETHER_SQL)
    assert_same_rows(invoice_jobs.run_invoice_customer_revenue(spark, base), duck(base),
                     invoice_normalize_sql.INVOICE_CUSTOMER_REVENUE_SQL)
    assert_same_rows(invoice_jobs.run_rejected_reason_summary(spark, base), duck(base),
                     invoice_normalize_sql.REJECTED_REASON_SUMMARY_SQL)


def test_equal_values_score_alike(spark):
    rows = spark.createDataFrame([(v,) for v in (1, 1, 1, 2, 9)], "v int")
    scored = C.fifth_scores(rows, "v", rows["v"].asc(), "score")
    assert sorted(tuple(r) for r in scored.collect()) == [(1, 1), (1, 1), (1, 1), (2, 4), (9, 5)]
