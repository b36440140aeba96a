"""Marketing reports over completed orders: customer scores and products bought together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesframe.functions.money import zero_money
from salesframe.operators.ordering import prefix_sums
from salesframe.plans.retail_reports import MONEY, order_totals, orders_with_status
from salesframe.session import checkpoint_dir
from salesframe.sources.store import StoreTables, read_store


def fifth_scores(df: DataFrame, value: str, worst_first: Column, score: str) -> DataFrame:
    """Add ``score``, 1 to 5: one plus the fifths of all rows whose ``value`` is strictly worse.

    Rows are counted per distinct value and the counts summed in order, so equal values score alike
    and no task sorts the whole table.
    """
    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias("held"))
    ranked = prefix_sums(counts, [worst_first], ["held"]).select(value, F.col("held_before").alias("worse"))
    total = df.agg(F.count(F.lit(1)).alias("total"))  # one row
    return df.join(ranked, value).crossJoin(total).withColumn(
        score, (1 + F.floor(5 * F.col("worse") / F.col("total"))).cast("int")).drop("worse", "total")


def customer_rfm(t: StoreTables) -> DataFrame:
    """Recency, frequency and revenue of every buying customer, each with a score from 1 to 5.

    Dated completed orders with at least one line count, whether or not the customer is still known.
    """
    orders = orders_with_status(t.orders).filter(F.col("order_date").isNotNull())
    customers = orders.join(order_totals(t.items), "order_id").groupBy("customer_id").agg(
        F.max("order_date").alias("last_date"), F.count(F.lit(1)).alias("orders"),
        zero_money(F.sum("revenue").cast(MONEY)).alias("revenue"))
    checkpoint_dir(t.orders.sparkSession)
    customers = customers.checkpoint()
    latest = customers.agg(F.max("last_date").alias("latest"))  # one row
    rows = customers.crossJoin(latest).select(
        "customer_id", F.datediff("latest", "last_date").alias("recency_days"), "orders", "revenue")
    rows = fifth_scores(rows, "recency_days", F.col("recency_days").desc(), "recency_score")
    rows = fifth_scores(rows, "orders", F.col("orders").asc(), "frequency_score")
    rows = fifth_scores(rows, "revenue", F.col("revenue").asc(), "revenue_score")
    return rows.select("customer_id", "recency_days", "orders", "revenue",
                       "recency_score", "frequency_score", "revenue_score")


def products_bought_together(t: StoreTables) -> DataFrame:
    """Pairs of products in the same completed order: how often, and how many times more than by chance.

    Products meet only inside their order, so the work grows with the squares of basket sizes.
    """
    checkpoint_dir(t.orders.sparkSession)
    baskets = (t.items.filter(F.col("product_id").isNotNull()).select("order_id", "product_id").distinct()
               .join(orders_with_status(t.orders).select("order_id"), "order_id", "left_semi").checkpoint())
    total = baskets.agg(F.count_distinct("order_id").cast("double").alias("baskets"))  # one row
    sold = baskets.groupBy("product_id").agg(F.count(F.lit(1)).cast("double").alias("sold"))
    a = baskets.select("order_id", F.col("product_id").alias("product_a"))
    b = baskets.select("order_id", F.col("product_id").alias("product_b"))
    pairs = a.join(b, "order_id").filter("product_a < product_b").groupBy("product_a", "product_b").agg(
        F.count(F.lit(1)).alias("orders_together"))
    return (pairs.join(sold.select(F.col("product_id").alias("product_a"), F.col("sold").alias("sold_a")), "product_a")
            .join(sold.select(F.col("product_id").alias("product_b"), F.col("sold").alias("sold_b")), "product_b")
            .crossJoin(total)
            .select("product_a", "product_b", "orders_together",
                    (F.col("orders_together") * F.col("baskets") / (F.col("sold_a") * F.col("sold_b"))).alias("lift")))


def run_customer_rfm(spark: SparkSession, base: str) -> DataFrame:
    return customer_rfm(read_store(spark, base))


def run_products_bought_together(spark: SparkSession, base: str) -> DataFrame:
    return products_bought_together(read_store(spark, base))
