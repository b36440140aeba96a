"""Report views that every session of the catalog reads."""

from __future__ import annotations

import os

import pytest

from salesframe.plans import report_views
from salesframe.sources.store import read_store


def test_publishing_again_replaces_the_views(spark, data_root):
    for folder in ("sf0.01", "sf0.001"):
        base = os.path.join(data_root, folder)
        report_views.publish_catalog_views(spark, base, "replaced_reports")
        assert spark.newSession().table("replaced_reports.store_orders").count() == read_store(spark, base).orders.count()
