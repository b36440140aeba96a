"""Split the store tables into rows that satisfy every constraint together and a quarantine of the rest.

Each table is judged once, parents first, and its verdicts are kept; children then look up their
parents' verdicts. Those lookups join plain stored tables, so a parent with very many children is
split by adaptive execution.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesframe.functions.money import ORDER_STATUSES
from salesframe.operators.integrity import union_all
from salesframe.session import checkpoint_dir, work_dir
from salesframe.sources.store import StoreTables, read_store
from salesframe.sources.versioned import VersionedTables


def judged(rows: DataFrame, breaks_rule: Column, parents: list[tuple[str, DataFrame]] = ()) -> DataFrame:
    """``rows`` with the first reason to reject each, or null: a null column or ``breaks_rule``
    ('broken_rule'), a parent id that is not found ('missing_parent'), a rejected parent ('rejected_parent').

    ``parents`` names the reference columns and the judged tables whose first column they hold.
    """
    broken, missing, rejected = F.coalesce(breaks_rule, F.lit(False)), F.lit(False), F.lit(False)
    for name in rows.columns:
        broken = broken | F.col(name).isNull()
    joined = rows
    for number, (column, parent) in enumerate(parents):
        verdict = f"_parent{number}"
        joined = joined.join(parent.select(F.col(parent.columns[0]).alias(column),
                                           F.col("reason").isNotNull().alias(verdict)), column, "left")
        missing = missing | F.col(verdict).isNull()
        rejected = rejected | F.coalesce(F.col(verdict), F.lit(False))
    reason = F.when(broken, "broken_rule").when(missing, "missing_parent").when(rejected, "rejected_parent")
    return joined.select(*rows.columns, reason.alias("reason")).checkpoint()


def quarantine_store(t: StoreTables, store: VersionedTables, quarantine: str) -> DataFrame:
    """Publish the accepted rows as a new version of the four tables in ``store`` and write the rejected
    rows with all their columns and the reason under ``quarantine``. Copies of a customer are one row.

    Returns ``table_name``, ``row_key`` (the first column as text) and ``reason`` of every rejected row.
    """
    spark = t.orders.sparkSession
    checkpoint_dir(spark)
    customers = t.customers.distinct()
    shared = (customers.groupBy("email").agg(F.min("customer_id").alias("low"), F.max("customer_id").alias("high"))
              .filter("email IS NOT NULL AND low <> high").select("email", F.lit(True).alias("shared")).checkpoint())
    flagged = customers.join(shared, "email", "left").select(
        *customers.columns, F.coalesce("shared", F.lit(False)).alias("shared"))
    verdicts = {"store_customers": judged(flagged, F.col("shared")).drop("shared")}
    verdicts["catalog_products"] = judged(t.products, F.col("unit_price") < 0)
    verdicts["store_orders"] = judged(t.orders, ~F.col("status").isin(*ORDER_STATUSES),
                                      [("customer_id", verdicts["store_customers"])])
    verdicts["order_lines"] = judged(t.items, (F.col("unit_price") < 0) | (F.col("quantity") <= 0),
                                     [("order_id", verdicts["store_orders"]), ("product_id", verdicts["catalog_products"])])
    store.publish({name: rows.filter("reason IS NULL").drop("reason") for name, rows in verdicts.items()})
    rejected = []
    for name, rows in verdicts.items():
        rows.filter("reason IS NOT NULL").write.parquet(f"{quarantine}/{name}")
        written = spark.read.parquet(f"{quarantine}/{name}")
        rejected.append(written.select(F.lit(name).alias("table_name"),
                                       F.col(written.columns[0]).cast("string").alias("row_key"), "reason"))
    return union_all(rejected)


def run_store_quarantine(spark: SparkSession, base: str) -> DataFrame:
    folder = work_dir(spark, "store-split")
    return quarantine_store(read_store(spark, base), VersionedTables(spark, f"{folder}/accepted"), f"{folder}/quarantine")
