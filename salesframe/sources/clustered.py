"""Store tables laid out for their access paths.

Orders are partitioned by status (a status filter reads only its folder),
bucketed on ``order_id`` and sorted by date inside each bucket file (date
ranges skip row groups by their statistics); order items are bucketed on
``order_id`` with the same bucket count, so joining the two tables on
``order_id`` needs no shuffle. Rows are first hash-partitioned into the bucket
count, so every task writes one file per bucket and status.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_clustered_store(orders: DataFrame, items: DataFrame, database: str, location: str,
                          buckets: int | None = None, mode: str = "errorifexists") -> tuple[DataFrame, DataFrame]:
    """Write ``<database>.orders`` and ``<database>.order_items`` as bucketed catalog tables.

    ``buckets`` is the session's number of shuffle partitions unless given. Existing tables are an
    error unless ``mode="overwrite"`` is asked for. An empty status fails the write: no folder can be
    named for it, and it would read back as null.
    """
    spark: SparkSession = orders.sparkSession
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    refused = F.raise_error(F.lit("an order has an empty status, which the clustered layout cannot keep"))
    (orders.withColumn("status", F.when(F.col("status") == "", refused).otherwise(F.col("status")))
     .repartition(buckets, "order_id")
     .write.mode(mode).partitionBy("status").bucketBy(buckets, "order_id").sortBy("order_date")
     .saveAsTable(f"{database}.orders"))
    (items.repartition(buckets, "order_id")
     .write.mode(mode).bucketBy(buckets, "order_id").sortBy("order_id")
     .saveAsTable(f"{database}.order_items"))
    written_orders = spark.table(f"{database}.orders").select(*orders.columns)
    written_items = spark.table(f"{database}.order_items").select(*items.columns)
    return written_orders, written_items
