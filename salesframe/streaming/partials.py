"""Partial aggregates that a stream writes per micro-batch, merged from time to time.

Every field of a partial is a minimum or a sum, so partials merge into the aggregate over all
their lines, in any grouping::

    <root>/<table>/batch_id=<n>/    partials of one micro-batch
    <root>/merged/                  versions of the partials merged so far, and up to which batch

A replayed micro-batch overwrites its own folder. Readers take the newest merged version and the
batches after it, so a replay is never counted twice and reads don't slow down with the stream's age.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesframe.sources.versioned import VersionedTables

#: Micro-batches between two merges.
MERGE_EVERY = 50

#: Keys of each partial table, and how its fields merge.
TABLES = {
    "customers": (["customer_id"], {"first_ts": F.min, "country": F.min}),
    "products": (["product_id"], {"name": F.min, "category": F.min, "price": F.min}),
    "orders": (["order_id"], {"customer": F.min, "first_ts": F.min, "status": F.min}),
    "order_items": (["order_id", "product_id"], {"quantity": F.sum, "price": F.min}),
    "daily_revenue": (["invoice_day", "invoice"], {"revenue": F.sum, "lines": F.sum}),
}


class PartialTables:
    def __init__(self, spark: SparkSession, root: str, merge_every: int = MERGE_EVERY):
        self.spark, self.root, self.merge_every = spark, root.rstrip("/"), merge_every
        self.merged = VersionedTables(spark, f"{self.root}/merged")

    def write(self, batch_id: int, tables: dict[str, DataFrame]) -> None:
        """Write the partials of one micro-batch, replacing an earlier attempt; merge when it is due."""
        for name, partial in tables.items():
            partial.write.mode("overwrite").parquet(f"{self.root}/{name}/batch_id={batch_id}")
        if (batch_id + 1) % self.merge_every == 0:
            last = self.spark.createDataFrame([(batch_id,)], "batch_id bigint")
            self.merged.publish({name: self.read(name) for name in tables} | {"last_batch": last})

    def read(self, name: str) -> DataFrame:
        """One row per key, over all micro-batches written so far."""
        keys, fields = TABLES[name]
        partials = self.spark.read.parquet(f"{self.root}/{name}")
        version = self.merged.current_version()
        if version:
            last = self.merged.read("last_batch", version).first()["batch_id"]
            partials = partials.filter(F.col("batch_id") > last).drop("batch_id").unionByName(self.merged.read(name, version))
        return partials.groupBy(*keys).agg(*[merge(field).alias(field) for field, merge in fields.items()])
