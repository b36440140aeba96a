"""Jobs over a folder holding the invoice export: (spark, base) -> DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesframe.plans import invoice_normalize as N
from salesframe.session import work_dir
from salesframe.sources.store import read_invoice_lines


def run_normalized_customers(spark: SparkSession, base: str) -> DataFrame:
    return N.derive_customers(N.usable_line_rows(read_invoice_lines(spark, base)))


def run_normalized_products(spark: SparkSession, base: str) -> DataFrame:
    return N.derive_products(N.usable_line_rows(read_invoice_lines(spark, base)))


def run_normalized_orders(spark: SparkSession, base: str) -> DataFrame:
    return N.derive_orders(N.usable_line_rows(read_invoice_lines(spark, base)))


def run_normalized_order_items(spark: SparkSession, base: str) -> DataFrame:
    return N.derive_order_items(N.usable_line_rows(read_invoice_lines(spark, base)))


def quarantine_rejected_lines(raw: DataFrame, path: str) -> DataFrame:
    """Write every rejected line with all raw columns and its reason to a new table at ``path``
    (an existing table there is an error, never replaced); return the written table."""
    N.rejected_lines(raw).write.mode("errorifexists").parquet(path)
    return raw.sparkSession.read.parquet(path)


def run_rejected_invoice_lines(spark: SparkSession, base: str) -> DataFrame:
    quarantine = quarantine_rejected_lines(read_invoice_lines(spark, base), work_dir(spark, "quarantine") + "/lines")
    return quarantine.select("line_id", "reason")


def run_rejected_reason_summary(spark: SparkSession, base: str) -> DataFrame:
    return N.rejected_reason_summary(read_invoice_lines(spark, base))


def run_invoice_customer_revenue(spark: SparkSession, base: str) -> DataFrame:
    return N.invoice_customer_revenue(read_invoice_lines(spark, base))


def run_export_quality_summary(spark: SparkSession, base: str) -> DataFrame:
    return N.export_quality_summary(read_invoice_lines(spark, base))


def run_approx_column_cardinality(spark: SparkSession, base: str) -> DataFrame:
    return N.approx_column_cardinality(read_invoice_lines(spark, base))
