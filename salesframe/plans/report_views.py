"""Sales reports as views of the catalog.

Session views end with their session. These are stored in the catalog with their SQL text, so every
session that shares the catalog reads them (with a metastore, later applications too), and they follow
the files they stand on. Publishing again replaces them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesframe.sources.files import quoted
from salesframe.sources.store import TABLE_SCHEMAS, table_path

SOURCES = ("store_customers", "catalog_products", "store_orders", "order_lines")

#: The reports in terms of the store tables. Items are summed by order before they meet the orders.
REPORTS = {
    "monthly_sales": """
        SELECT CAST(trunc(order_date, 'MM') AS DATE) AS month, CAST(SUM(revenue) AS DECIMAL(33,2)) AS revenue,
               COUNT(*) AS orders, SUM(units) AS units
        FROM {store_orders} JOIN (
            SELECT order_id, SUM(quantity * unit_price) AS revenue, SUM(quantity) AS units FROM {order_lines} GROUP BY order_id
        ) USING (order_id)
        WHERE status = 'completed' AND order_date IS NOT NULL
        GROUP BY 1""",
    "customer_revenue": """
        SELECT customer_id, first_name, last_name, email, CAST(COALESCE(revenue, 0) AS DECIMAL(33,2)) AS revenue,
               COALESCE(completed_orders, 0) AS completed_orders
        FROM (SELECT DISTINCT customer_id, first_name, last_name, email FROM {store_customers}) LEFT JOIN (
            SELECT customer_id, SUM(revenue) AS revenue, COUNT(*) AS completed_orders
            FROM {store_orders} LEFT JOIN (
                SELECT order_id, SUM(quantity * unit_price) AS revenue FROM {order_lines} GROUP BY order_id
            ) USING (order_id)
            WHERE status = 'completed'
            GROUP BY customer_id
        ) USING (customer_id)""",
    "product_performance": """
        SELECT product_id, product_name, category, COALESCE(units, 0) AS units_sold,
               CAST(COALESCE(revenue, 0) AS DECIMAL(33,2)) AS revenue
        FROM {catalog_products} LEFT JOIN (
            SELECT product_id, SUM(quantity) AS units, SUM(quantity * unit_price) AS revenue
            FROM {order_lines} JOIN {store_orders} USING (order_id)
            WHERE status = 'completed'
            GROUP BY product_id
        ) USING (product_id)""",
}


def publish_catalog_views(spark: SparkSession, base: str, namespace: str) -> DataFrame:
    """Create or replace the report views in ``namespace`` over the store tables in folder ``base``.

    The store tables become views of that namespace as well. Returns one row per report with the
    number of rows it has now.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(namespace)}")
    names = {name: f"{quoted(namespace)}.{quoted(name)}" for name in (*SOURCES, *REPORTS)}
    for name in SOURCES:
        columns = ", ".join(f"CAST({quoted(f.name)} AS {f.dataType.simpleString()}) AS {quoted(f.name)}" for f in TABLE_SCHEMAS[name])
        spark.sql(f"CREATE OR REPLACE VIEW {names[name]} AS SELECT {columns} FROM parquet.{quoted(table_path(base, name))}")
    for name, report in REPORTS.items():
        spark.sql(f"CREATE OR REPLACE VIEW {names[name]} AS {report.format(**names)}")
    sizes = [spark.table(names[name]).agg(F.count("*").alias("row_count")).select(F.lit(name).alias("view_name"), "row_count")
             for name in REPORTS]
    return sizes[0].unionByName(sizes[1]).unionByName(sizes[2])


def run_publish_catalog_views(spark: SparkSession, base: str) -> DataFrame:
    """Publish the reports of a store folder to the namespace ``sales_reports``."""
    return publish_catalog_views(spark, base, "sales_reports")
