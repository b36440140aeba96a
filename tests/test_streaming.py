"""Streaming jobs: redeliveries kept once across micro-batches and restarts, late lines counted."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from salesframe.plans.invoice_normalize import usable_lines
from salesframe.sources.store import INVOICE_LINES_SCHEMA, read_invoice_lines
from salesframe.streaming import invoices as S
from salesframe.streaming.partials import PartialTables


def _write_parts(df, folder, parts):
    """Split lines in export order into consecutive files, as an export would deliver them."""
    ordered = df.orderBy("exported_at", "line_id").collect()
    step = len(ordered) // parts + 1
    spark = df.sparkSession
    for i in range(parts):
        chunk = ordered[i * step:(i + 1) * step]
        if chunk:
            spark.createDataFrame(chunk, INVOICE_LINES_SCHEMA).coalesce(1).write.parquet(f"{folder}/part{i:03d}")


def test_dedup_survives_restart_between_batches(spark, sf0001, scratch_dir):
    raw = read_invoice_lines(spark, sf0001)
    source = f"{scratch_dir}/in"
    # Redeliver a few lines later in the export (same content, same line_id).
    copies = raw.orderBy("line_id").limit(25)
    _write_parts(raw, source, 3)
    sink, ck = f"{scratch_dir}/sink", f"{scratch_dir}/ck"
    S.start_dedup(spark, source + "/*", sink, ck).awaitTermination()
    copies.coalesce(1).write.parquet(f"{source}/part900")
    S.start_dedup(spark, source + "/*", sink, ck).awaitTermination()   # restart on the same checkpoint
    out = spark.read.schema(INVOICE_LINES_SCHEMA).parquet(sink)
    assert out.count() == raw.select("line_id").distinct().count()
    assert out.groupBy("line_id").count().filter("count > 1").count() == 0
    assert sorted(tuple(r) for r in out.collect()) == sorted(tuple(r) for r in raw.dropDuplicates(["line_id"]).collect())


def test_daily_revenue_matches_batch(spark, sf0001, scratch_dir):
    got = S.streaming_daily_revenue(spark, f"{sf0001}/invoice_lines.parquet", f"{scratch_dir}/p", f"{scratch_dir}/ck")
    lines = usable_lines(read_invoice_lines(spark, sf0001)).filter(F.col("status") == "completed")
    want = lines.groupBy(F.to_date("invoice_ts").alias("invoice_day")).agg(
        F.sum((F.col("quantity_abs") * F.col("price_num")).cast("double")).alias("revenue"),
        F.count(F.lit(1)).alias("lines"), F.count_distinct("order_id").alias("invoices"))
    a = {r[0]: (round(r[1], 6), r[2], r[3]) for r in got.collect()}
    b = {r[0]: (round(r[1], 6), r[2], r[3]) for r in want.collect()}
    assert a == b and len(a) > 0
    # A replayed run on the same checkpoint adds nothing.
    again = S.streaming_daily_revenue(spark, f"{sf0001}/invoice_lines.parquet", f"{scratch_dir}/p", f"{scratch_dir}/ck")
    assert {r[0]: (round(r[1], 6), r[2], r[3]) for r in again.collect()} == a


def test_ingest_stream_tables(spark, sf0001, scratch_dir):
    counts = dict(S.streaming_invoice_ingest(spark, f"{sf0001}/invoice_lines.parquet", f"{scratch_dir}/l",
                                             f"{scratch_dir}/ck").collect())
    assert set(counts) == {"customers", "products", "orders", "order_items"} and min(counts.values()) > 0


def _line(i, t):
    return (i, "1", "A", None, "1", "2024-01-01 00:00:00", "1.0", "1.0", "UK", t)


def test_late_originals_are_kept_and_late_copies_dropped(spark, scratch_dir):
    t0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    spark.createDataFrame([_line(1, t0), _line(2, t0 + dt.timedelta(days=90))], INVOICE_LINES_SCHEMA).write.parquet(
        f"{scratch_dir}/in/a")
    S.start_dedup(spark, f"{scratch_dir}/in/*", f"{scratch_dir}/out", f"{scratch_dir}/ck").awaitTermination()
    late = [_line(1, t0), _line(3, t0 - dt.timedelta(days=1))]  # a copy, and a line never seen before
    spark.createDataFrame(late, INVOICE_LINES_SCHEMA).write.parquet(f"{scratch_dir}/in/b")
    S.start_dedup(spark, f"{scratch_dir}/in/*", f"{scratch_dir}/out", f"{scratch_dir}/ck").awaitTermination()
    assert sorted(r["line_id"] for r in spark.read.parquet(f"{scratch_dir}/out").collect()) == [1, 2, 3]


def test_streamed_store_tables_equal_batch_normalization(spark, sf0001, scratch_dir):
    from salesframe.plans import invoice_normalize as N
    source = f"{scratch_dir}/in"
    _write_parts(read_invoice_lines(spark, sf0001), source, 4)
    ck, partials = f"{scratch_dir}/ck", f"{scratch_dir}/partials"
    # Two runs over growing input on one checkpoint, as after a restart.
    S.start_store_ingest(spark, source + "/part00[01]", partials, ck).awaitTermination()
    S.start_store_ingest(spark, source + "/part*", partials, ck).awaitTermination()
    streamed = S.current_store_tables(spark, partials)
    batch = N.normalize_invoices(read_invoice_lines(spark, sf0001))
    for name in ("customers", "products", "orders", "order_items"):
        assert sorted(tuple(r) for r in streamed[name].collect()) == sorted(tuple(r) for r in batch[name].collect()), name


def test_merged_partials_give_the_same_tables(spark, sf0001, scratch_dir):
    source, ck = f"{scratch_dir}/in", f"{scratch_dir}/ck"
    _write_parts(read_invoice_lines(spark, sf0001), source, 5)
    found = []
    for every, run in ((2, "merged"), (100, "apart")):
        root = f"{scratch_dir}/{run}"
        S.start_store_ingest(spark, source + "/part*", root, ck + run, max_files_per_trigger=1, merge_every=every).awaitTermination()
        tables = S.current_store_tables(spark, root)
        found.append({name: sorted(tuple(r) for r in df.collect()) for name, df in tables.items()})
    assert found[0] == found[1]
    merged = PartialTables(spark, f"{scratch_dir}/merged")
    assert merged.merged.read("last_batch").first()[0] == 3
    # A replay of a merged batch changes nothing.
    batch = spark.read.parquet(f"{scratch_dir}/merged/order_items/batch_id=1").checkpoint()
    merged.write(1, {"order_items": batch})
    assert merged.read("order_items").agg(F.sum("quantity")).first()[0] == sum(r[3] for r in found[0]["order_items"])


def test_stream_final_tables_match_sql(spark, data_root, scratch_dir):
    import os

    from helpers import assert_same_rows, duck
    from salesframe.streaming import invoices_sql as Q
    base = os.path.join(data_root, "odd")
    con = duck(base)
    src = f"{base}/invoice_lines.parquet"
    assert_same_rows(S.streaming_invoice_dedup(spark, src, f"{scratch_dir}/s", f"{scratch_dir}/c1"), con,
                     Q.STREAMING_INVOICE_DEDUP_SQL)
    assert_same_rows(S.streaming_daily_revenue(spark, src, f"{scratch_dir}/p", f"{scratch_dir}/c2"), con,
                     Q.STREAMING_DAILY_REVENUE_SQL)
