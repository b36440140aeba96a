"""Normalization of the flat invoice export into customers, products, orders and order items.

The export delivers every business field as text. A line is *usable* when its
stripped invoice and stock code are non-empty, its date, quantity and price
parse, its quantity is not zero and it names a customer. Invoices starting with
an upper-case ``C`` are cancellations; quantities become absolute values. The
customer key is the customer number rounded half to even, printed as an integer.

"First" always means the smallest ``line_id`` (the position in the export), taken
per column among non-null values, so results do not depend on partitioning.

Redelivered lines repeat a ``line_id`` with identical content and are kept once
(one shuffle on ``line_id``); the usable lines are then reused by the four
aggregations, which all combine partially before their shuffles, so a customer
or stock code holding a large share of the lines never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesframe.functions.money import exact_product
from salesframe.functions.text import (
    parse_decimal,
    parse_invoice_timestamp,
    round_half_even_to_int_text,
    strip,
)
from salesframe.operators.ordering import by_key, first_non_null, gap_free_ids, shuffle_partitions

CANCELLED = "cancelled"
COMPLETED = "completed"
EMAIL_DOMAIN = "retail.local"

# Reasons a line is rejected, in the order they are tested.
REJECT_REASONS = ("missing_invoice", "missing_stock_code", "bad_invoice_date", "bad_quantity",
                  "bad_price", "zero_quantity", "missing_customer")

RAW_COLUMNS = ("invoice", "stock_code", "description", "quantity", "invoice_date", "price",
               "customer_id", "country")
NUMERIC_COLUMNS = ("quantity", "price", "customer_id")


def parsed_lines(raw: DataFrame) -> DataFrame:
    """Every delivered line with stripped keys and parsed date, quantity, price and customer number.

    Redelivered copies are kept here; each consumer removes them where they matter.
    """
    return raw.select(
        "line_id",
        strip("invoice").alias("invoice_key"),
        strip("stock_code").alias("stock_key"),
        "description",
        "country",
        parse_invoice_timestamp("invoice_date").alias("invoice_ts"),
        parse_decimal("quantity").alias("quantity_num"),
        parse_decimal("price").alias("price_num"),
        parse_decimal("customer_id").alias("customer_num"),
    )


def _empty(name: str) -> Column:
    return F.col(name).isNull() | (F.length(name) == 0)


def _reason() -> Column:
    """The first reason a parsed line is unusable, or null for a usable line."""
    return (F.when(_empty("invoice_key"), "missing_invoice")
            .when(_empty("stock_key"), "missing_stock_code")
            .when(F.col("invoice_ts").isNull(), "bad_invoice_date")
            .when(F.col("quantity_num").isNull(), "bad_quantity")
            .when(F.col("price_num").isNull(), "bad_price")
            .when(F.col("quantity_num") == 0, "zero_quantity")
            .when(F.col("customer_num").isNull(), "missing_customer"))


def _usable() -> Column:
    """True for a usable parsed line. Each parsed value appears once: a null quantity makes
    ``quantity_num != 0`` null, which a filter treats as false."""
    return ((F.length("invoice_key") > 0) & (F.length("stock_key") > 0) & F.col("invoice_ts").isNotNull()
            & (F.col("quantity_num") != 0) & F.col("price_num").isNotNull() & F.col("customer_num").isNotNull())


def usable_line_rows(raw: DataFrame) -> DataFrame:
    """Usable lines with ``order_id``, ``product_id``, customer key, status and absolute quantity,
    one row per delivered copy.

    Customers, products and orders are minimums and first-by-position values, which
    identical copies cannot change, so they aggregate these rows directly and need no
    de-duplication shuffle; item quantities are sums and remove copies themselves.
    """
    p = parsed_lines(raw)
    return (p.filter(_usable())
            .select(
                "line_id",
                F.col("invoice_key").alias("order_id"),
                F.col("stock_key").alias("product_id"),
                round_half_even_to_int_text(F.col("customer_num")).alias("customer_key"),
                F.when(F.col("invoice_key").startswith("C"), F.lit(CANCELLED)).otherwise(F.lit(COMPLETED))
                .alias("status"),
                F.abs("quantity_num").alias("quantity_abs"),
                "price_num",
                "invoice_ts",
                "description",
                "country",
            ))


def usable_lines(raw: DataFrame) -> DataFrame:
    """Usable lines, each ``line_id`` once."""
    return usable_line_rows(raw).distinct()


def rejected_lines(raw: DataFrame) -> DataFrame:
    """Every distinct line that normalization drops, with all raw columns and the first failing reason.

    Lines are tested before copies are removed, so only rejected lines are shuffled.
    """
    p = raw.select(
        "*",
        strip("invoice").alias("invoice_key"),
        strip("stock_code").alias("stock_key"),
        parse_invoice_timestamp("invoice_date").alias("invoice_ts"),
        parse_decimal("quantity").alias("quantity_num"),
        parse_decimal("price").alias("price_num"),
        parse_decimal("customer_id").alias("customer_num"),
    )
    rejected = p.filter(~F.coalesce(_usable(), F.lit(False)))
    return rejected.withColumn("reason", _reason()).select(*raw.columns, "reason").distinct()


def rejected_reason_summary(raw: DataFrame) -> DataFrame:
    """Rejected lines per export day and first failing reason; redelivered copies count once."""
    return rejected_lines(raw).groupBy(F.to_date("exported_at").alias("export_day"), "reason").agg(
        F.count(F.lit(1)).alias("lines"))


def invoice_customer_revenue(raw: DataFrame) -> DataFrame:
    """Completed revenue per customer key straight from the export: quantity times unrounded price.

    Redelivered copies count once. Customers whose usable lines are all cancelled have revenue 0.
    """
    revenue = F.when(F.col("status") == COMPLETED, exact_product("quantity_abs", "price_num")).otherwise(0)
    lines = usable_line_rows(raw).select("line_id", F.col("customer_key").alias("customer_id"), revenue.alias("revenue")).distinct()
    return lines.groupBy("customer_id").agg(F.round(F.sum("revenue"), 6).cast("decimal(38,6)").alias("revenue"))


def _money2(col: Column) -> Column:
    """Round half away from zero to cents, stored as decimal(12,2); null if it has too many digits for that."""
    return F.round(col, 2).try_cast("decimal(12,2)")


def derive_customers(lines: DataFrame) -> DataFrame:
    """One customer per customer key: empty names, a generated email, first purchase date and first country."""
    return lines.groupBy(F.col("customer_key").alias("customer_id")).agg(
        F.to_date(F.min("invoice_ts")).alias("signup_date"),
        first_non_null("country", "line_id").alias("country"),
    ).select(
        "customer_id",
        F.lit("").alias("first_name"),
        F.lit("").alias("last_name"),
        F.concat(F.lit("customer-"), F.col("customer_id"), F.lit("@" + EMAIL_DOMAIN)).alias("email"),
        "signup_date",
        "country",
    )


def derive_products(lines: DataFrame, category_col: str = "country") -> DataFrame:
    """One product per stock code: first description, first ``category_col`` value, first price."""
    return lines.groupBy("product_id").agg(
        first_non_null("description", "line_id").alias("product_name"),
        first_non_null(category_col, "line_id").alias("category"),
        _money2(F.min_by("price_num", "line_id")).alias("unit_price"),
    )


def derive_orders(lines: DataFrame) -> DataFrame:
    """One order per invoice: first line's customer and status, earliest date."""
    return lines.groupBy("order_id").agg(
        F.min_by("customer_key", "line_id").alias("customer_id"),
        F.to_date(F.min("invoice_ts")).alias("order_date"),
        F.min_by("status", "line_id").alias("status"),
    )


def derive_order_items(lines: DataFrame, partitions: int | None = None) -> DataFrame:
    """One item per (invoice, stock code): summed absolute quantity, first price, ids 1..n by key.

    A quantity or price too large for its column becomes null, which the checks of a load count as a violation.

    One shuffle on (order_id, product_id) serves both the removal of redelivered copies
    (distinct on the line within its item) and the sum, since both group by a superset
    of those keys. An (invoice, stock code) pair is never hot, unlike a customer or product.
    """
    per_line = by_key(lines.select("order_id", "product_id", "line_id", "quantity_abs", "price_num"),
                      "order_id", "product_id").distinct()
    items = per_line.groupBy("order_id", "product_id").agg(
        F.sum("quantity_abs").try_cast("int").alias("quantity"),
        _money2(F.min_by("price_num", "line_id")).alias("unit_price"),
    )
    numbered = gap_free_ids(items, ["order_id", "product_id"], "order_item_id", partitions or shuffle_partitions(items))
    return numbered.select("order_item_id", "order_id", "product_id", "quantity", "unit_price")


def normalize_invoices(raw: DataFrame) -> dict[str, DataFrame]:
    """The four store tables derived from the export, parents first."""
    lines = usable_line_rows(raw)
    return {
        "customers": derive_customers(lines),
        "products": derive_products(lines),
        "orders": derive_orders(lines),
        "order_items": derive_order_items(lines),
    }


def export_quality_summary(raw: DataFrame) -> DataFrame:
    """Per raw column: distinct lines, missing values, unparseable values and padded values.

    Each line is reduced to its id and a few flags before copies are removed, so the
    shuffle moves flags instead of text; one aggregation then counts every column and
    the single result row is turned into one row per column.
    """
    flags = [F.col("line_id")]
    for name in RAW_COLUMNS:
        raw_col = F.col(name)
        stripped = strip(raw_col)
        missing = raw_col.isNull() | (F.length(stripped) == 0)
        if name in NUMERIC_COLUMNS:
            bad = parse_decimal(raw_col).isNull()
        elif name == "invoice_date":
            bad = parse_invoice_timestamp(raw_col).isNull()
        else:
            bad = F.lit(False)
        flags += [missing.alias(f"{name}__m"), (~missing & bad).alias(f"{name}__u"),
                  (~missing & (stripped != raw_col)).alias(f"{name}__p")]
    lines = by_key(raw.select(*flags), "line_id").distinct()
    aggs = [F.count(F.lit(1)).alias("lines")]
    for name in RAW_COLUMNS:
        aggs += [F.count_if(f"{name}__m").alias(f"{name}__missing"),
                 F.count_if(f"{name}__u").alias(f"{name}__unparseable"),
                 F.count_if(f"{name}__p").alias(f"{name}__padded")]
    one = lines.agg(*aggs)
    stack = ", ".join(
        f"'{n}', `{n}__missing`, `{n}__unparseable`, `{n}__padded`" for n in RAW_COLUMNS)
    return one.selectExpr(
        "lines", f"stack({len(RAW_COLUMNS)}, {stack}) AS (column_name, missing, unparseable, padded)"
    ).select("column_name", "lines", "missing", "unparseable", "padded")


def approx_column_cardinality(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct non-null values of every raw text column (HyperLogLog++ sketches).

    Redelivered copies do not change distinct counts, so no de-duplication is needed.
    """
    text_cols = [f.name for f in raw.schema.fields if f.dataType.simpleString() == "string"]
    one = raw.agg(*[F.approx_count_distinct(c, rsd).alias(c) for c in text_cols])
    stack = ", ".join(f"'{c}', `{c}`" for c in text_cols)
    return one.selectExpr(f"stack({len(text_cols)}, {stack}) AS (column_name, estimate)").select(
        "column_name", F.col("estimate").cast("long"))
