"""Churn profile, split, features and score metrics against independent SQL (DuckDB)."""

from __future__ import annotations

import os

import pytest

from helpers import assert_same_rows, duck
from salesframe.plans import churn_model as CM
from salesframe.plans import churn_profile as CP
from salesframe.plans import churn_profile_sql as S
from salesframe.plans import invoice_jobs as IJ
from salesframe.plans import invoice_normalize_sql as NS

JOBS = {n[len("run_"):]: getattr(m, n) for m in (CP, CM) for n in dir(m)
        if n.startswith("run_") and hasattr(S, n[len("run_"):].upper() + "_SQL")}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_sql(spark, data_root, folder, name):
    base = os.path.join(data_root, folder)
    assert_same_rows(JOBS[name](spark, base), duck(base), getattr(S, f"{name.upper()}_SQL"))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_export_quality_summary_matches_sql(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    assert_same_rows(IJ.run_export_quality_summary(spark, base), duck(base), NS.EXPORT_QUALITY_SUMMARY_SQL)
