"""The shop's invoice export as it leaves the till system: header CSV files under their original headings.

Every file starts with its own header record, so files may order their columns differently. Line ids
are the records' positions over all files in name order, which is what "first" means downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesframe.session import checkpoint_dir
from salesframe.sources.files import CSV_OPTIONS, MISSING_VALUES

# Headings of the export and the columns they become.
HEADINGS = {
    "Invoice": "invoice",
    "StockCode": "stock_code",
    "Description": "description",
    "Quantity": "quantity",
    "InvoiceDate": "invoice_date",
    "Price": "price",
    "Customer ID": "customer_id",
    "Country": "country",
}


def read_invoice_csv(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the CSV files at ``path``: ``line_id`` (1 to n without gaps) and the fields as text.

    Fields keep line breaks and surrounding white space; white space around headings is ignored and a
    heading that a file lacks gives nulls. A record of another width than the first fails the read.
    A file is read by one task, since a quoted field may hold line breaks; files are read in parallel.
    """
    checkpoint_dir(spark)
    fields = spark.read.options(**CSV_OPTIONS | {"header": "false"}).option("multiLine", True).option(
        "mode", "FAILFAST").csv(path)
    # Kept once: positions depend on how Spark packs files into tasks, which may change between runs.
    records = fields.select(F.col("_metadata.file_path").alias("file"), F.monotonically_increasing_id().alias("position"),
                            F.array(*fields.columns).alias("fields")).checkpoint()
    # One row per file: its header, where it starts and how many lines come in the files before it. The header is
    # looked up by its position, since an aggregate that returns an array would sort every record first.
    starts = records.groupBy("file").agg(F.min("position").alias("position"), F.count(F.lit(1)).alias("records"))
    files = records.join(F.broadcast(starts), ["file", "position"])
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file", F.col("position").alias("start"), F.transform("fields", lambda h: F.trim(h)).alias("header"),
                         F.coalesce(F.sum(F.col("records") - 1).over(earlier), F.lit(0)).alias("lines_before"))
    lines = records.join(F.broadcast(files), "file").filter(F.col("position") > F.col("start"))

    def field(heading: str):
        value = F.get("fields", F.array_position("header", heading).cast("int") - 1)
        return F.when(~value.isin(*MISSING_VALUES), value)

    return lines.select((F.col("position") - F.col("start") + F.col("lines_before")).alias("line_id"),
                        *[field(heading).alias(name) for heading, name in HEADINGS.items()])
