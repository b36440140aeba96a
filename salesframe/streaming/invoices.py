"""Structured Streaming jobs over the invoice export.

The export is read as a file stream. Redelivered lines repeat a ``line_id`` with
identical content and may come at any time, and a backfilled file may bring lines
older than all others. The state therefore keeps every ``line_id`` seen (one small row
each, on disk with the RocksDB state store of ``build_session``), so no line is lost
and none is kept twice.
Progress lives in the checkpoint folder, and every sink is idempotent per
micro-batch, so a stopped job resumes without loss or double counting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from salesframe.functions.money import exact_product
from salesframe.operators.ordering import gap_free_ids
from salesframe.plans.invoice_normalize import COMPLETED, EMAIL_DOMAIN, usable_line_rows
from salesframe.sources.store import INVOICE_LINES_SCHEMA
from salesframe.streaming.partials import MERGE_EVERY, PartialTables


def invoice_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the export's Parquet files. ``path`` is a folder of files or a single file."""
    reader = spark.readStream.schema(INVOICE_LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_single_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _is_single_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` names one Parquet file rather than a folder of them (any file system)."""
    if not path.rstrip("/").endswith(".parquet") or any(ch in path for ch in "*?["):
        return False
    files = spark.read.parquet(path).inputFiles()
    return len(files) == 1 and files[0].rstrip("/").endswith(path.rstrip("/").rsplit("/", 1)[-1])


def deduplicate_lines(stream: DataFrame) -> DataFrame:
    """Each line_id once, however late its first or a further copy arrives."""
    return stream.dropDuplicates(["line_id"])


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()


def start_dedup(spark: SparkSession, source: str, sink: str, checkpoint: str,
                available_now: bool = True) -> StreamingQuery:
    """Append every distinct line, unchanged, to a Parquet sink (exactly once through the checkpoint)."""
    lines = deduplicate_lines(invoice_stream(spark, source))
    writer = (lines.writeStream.format("parquet").option("path", sink)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def streaming_invoice_dedup(spark: SparkSession, source: str, sink: str, checkpoint: str) -> DataFrame:
    """Run the de-duplicating stream over all available files and return the sink table."""
    _run(start_dedup(spark, source, sink, checkpoint))
    return spark.read.schema(INVOICE_LINES_SCHEMA).parquet(sink)


def _daily_partials(batch: DataFrame) -> DataFrame:
    """Per (invoice day, invoice) of one micro-batch: exact decimal revenue and usable completed lines."""
    lines = usable_line_rows(batch).filter(F.col("status") == COMPLETED)
    return lines.groupBy(F.to_date("invoice_ts").alias("invoice_day"), F.col("order_id").alias("invoice")).agg(
        F.sum(exact_product("quantity_abs", "price_num")).alias("revenue"),
        F.count(F.lit(1)).alias("lines"))


def start_daily_revenue(spark: SparkSession, source: str, partials: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Stream de-duplicated lines into per-batch partial sums keyed by (day, invoice).

    A batch replayed after a stop replaces its earlier attempt instead of adding to it.
    """
    lines, tables = deduplicate_lines(invoice_stream(spark, source)), PartialTables(spark, partials)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        tables.write(batch_id, {"daily_revenue": _daily_partials(batch)})

    writer = lines.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def daily_revenue(spark: SparkSession, partials: str) -> DataFrame:
    """Current daily revenue: late lines land in later batches and update their day here."""
    return PartialTables(spark, partials).read("daily_revenue").groupBy("invoice_day").agg(
        F.sum("revenue").cast("double").alias("revenue"), F.sum("lines").cast("long").alias("lines"),
        F.count_distinct("invoice").alias("invoices"))


def streaming_daily_revenue(spark: SparkSession, source: str, partials: str, checkpoint: str) -> DataFrame:
    _run(start_daily_revenue(spark, source, partials, checkpoint))
    return daily_revenue(spark, partials)


def _first(value: str, position: str = "line_id"):
    """(position, value) of the first non-null ``value``: a struct whose minimum merges exactly."""
    return F.min(F.when(F.col(value).isNotNull(), F.struct(F.col(position).alias("pos"), F.col(value).alias("v"))))


def batch_partials(lines: DataFrame) -> dict[str, DataFrame]:
    """Per-key partial aggregates of one micro-batch of usable lines.

    Every field is a minimum (of a timestamp, or of a (position, value) struct) or a sum,
    so partials of many batches merge into exactly the aggregate over all their lines.
    """
    return {
        "customers": lines.groupBy(F.col("customer_key").alias("customer_id")).agg(
            F.min("invoice_ts").alias("first_ts"), _first("country").alias("country")),
        "products": lines.groupBy("product_id").agg(
            _first("description").alias("name"), _first("country").alias("category"),
            _first("price_num").alias("price")),
        "orders": lines.groupBy("order_id").agg(
            _first("customer_key").alias("customer"), F.min("invoice_ts").alias("first_ts"),
            _first("status").alias("status")),
        "order_items": lines.groupBy("order_id", "product_id").agg(
            F.sum("quantity_abs").alias("quantity"), _first("price_num").alias("price")),
    }


def start_store_ingest(spark: SparkSession, source: str, partials_path: str, checkpoint: str,
                       available_now: bool = True, max_files_per_trigger: int | None = None,
                       merge_every: int = MERGE_EVERY) -> StreamingQuery:
    """Stream de-duplicated usable lines into per-batch partial aggregates of the four tables.

    A replayed batch replaces its earlier attempt; every ``merge_every`` batches the partials are merged.
    """
    lines = deduplicate_lines(invoice_stream(spark, source, max_files_per_trigger))
    tables = PartialTables(spark, partials_path, merge_every)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        usable = usable_line_rows(batch).persist()  # parsed once for the four tables
        tables.write(batch_id, batch_partials(usable))
        usable.unpersist()

    writer = lines.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _money2(col):
    return F.round(col, 2).cast("decimal(12,2)")


def current_store_tables(spark: SparkSession, partials_path: str) -> dict[str, DataFrame]:
    """The four normalized tables, merged from the partial aggregates of every batch so far.

    The merge reads partials (one row per key and batch), not lines; item ids are
    numbered 1..n in (order, product) order at read time.
    """
    read = PartialTables(spark, partials_path).read
    customers = read("customers").select(
        "customer_id", F.lit("").alias("first_name"), F.lit("").alias("last_name"),
        F.concat(F.lit("customer-"), F.col("customer_id"), F.lit("@" + EMAIL_DOMAIN)).alias("email"),
        F.to_date("first_ts").alias("signup_date"), F.col("country.v").alias("country"))
    products = read("products").select(
        "product_id", F.col("name.v").alias("product_name"), F.col("category.v").alias("category"),
        _money2(F.col("price.v")).alias("unit_price"))
    orders = read("orders").select(
        "order_id", F.col("customer.v").alias("customer_id"), F.to_date("first_ts").alias("order_date"),
        F.col("status.v").alias("status"))
    items = read("order_items").select(
        "order_id", "product_id", F.col("quantity").cast("int"), _money2(F.col("price.v")).alias("unit_price"))
    numbered = gap_free_ids(items, ["order_id", "product_id"], "order_item_id")
    return {"customers": customers, "products": products, "orders": orders,
            "order_items": numbered.select("order_item_id", "order_id", "product_id", "quantity", "unit_price")}


def streaming_invoice_ingest(spark: SparkSession, source: str, partials_path: str, checkpoint: str) -> DataFrame:
    """Run the ingest stream and return the current row count of each store table."""
    _run(start_store_ingest(spark, source, partials_path, checkpoint))
    tables = current_store_tables(spark, partials_path)
    counts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
              for name, df in tables.items()]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
