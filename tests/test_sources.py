"""Readers and writers: CSV round trips, preferred reads, workbooks, bulk appends, JDBC and clustered tables."""

from __future__ import annotations

import datetime as dt
import io
import os
import tracemalloc
import zipfile
from decimal import Decimal

import pytest
from salesframe.sources import files
from salesframe.sources.clustered import write_clustered_store
from salesframe.sources.invoice_csv import read_invoice_csv
from salesframe.sources.store import ORDER_ITEMS_SCHEMA, ORDERS_SCHEMA
from salesframe.sources.workbook import first_sheet_rows, read_workbooks, workbook_frames


def test_csv_round_trip_keeps_commas_quotes_and_blanks(spark, scratch_dir):
    rows = [("a, \"quoted\" b", " ", 1), ("plain", "x", 2)]
    df = spark.createDataFrame(rows, "t string, blank string, n int")
    files.write_csv(df.coalesce(1), scratch_dir + "/csv")
    back = files.read_csv(spark, scratch_dir + "/csv")
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)
    assert dict(back.dtypes)["blank"] == "string" and dict(back.dtypes)["n"] == "int"


def test_csv_keeps_line_breaks_and_text_columns(spark, scratch_dir):
    rows = [("first\nsecond", "1"), ("plain", "2")]
    files.write_csv(spark.createDataFrame(rows, "note string, code string").coalesce(1), scratch_dir + "/csv")
    back = files.csv_to_parquet(spark, scratch_dir + "/csv", scratch_dir + "/parquet", text_columns=["code"])
    assert sorted(tuple(r) for r in back.collect()) == rows


def test_csv_words_for_missing_values_leave_columns_numeric(spark, scratch_dir):
    rows = [("1", "2.5", "NA", "a", "7"), ("NA", "N/A", "", "null", "8"), ("-3", "1e3", "NaN", "NAN", "9")]
    files.write_csv(spark.createDataFrame(rows, "n string, `x.y` string, none string, t string, code string").coalesce(1), scratch_dir + "/csv")
    back = files.read_csv(spark, scratch_dir + "/csv", missing=files.MISSING_VALUES, text_columns=["code"])
    assert back.dtypes == [("n", "bigint"), ("x.y", "double"), ("none", "string"), ("t", "string"), ("code", "string")]
    assert [tuple(r) for r in back.collect()] == [
        (1, 2.5, None, "a", "7"), (None, None, None, None, "8"), (-3, 1000.0, None, "NAN", "9")]
    with pytest.raises(ValueError):
        files.read_csv(spark, scratch_dir + "/csv", schema=back.schema, missing=("NA",))


def test_invoice_csv_numbers_lines_over_files_with_their_own_headers(spark, scratch_dir):
    # Made-up export files: the second orders its columns differently.
    os.makedirs(scratch_dir + "/export")
    with open(scratch_dir + "/export/a.csv", "w") as fh:
        fh.write('Invoice, StockCode ,Description,Quantity,InvoiceDate,Price,Customer ID,Country\n'
                 '500,9,"Cup, ""big""\nblue",2,2024-03-05 10:00:00,1.50,17.0, UK \n501,9,NaN,1,,1.50,NA,""\n')
    with open(scratch_dir + "/export/b.csv", "w") as fh:
        fh.write('Country,Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID\nFR,502,9,Cup,1,x,2,18\n')
    read = read_invoice_csv(spark, scratch_dir + "/export")
    assert "SortAggregate" not in read._jdf.queryExecution().executedPlan().toString()  # it would sort every record
    got = [tuple(r) for r in read.orderBy("line_id").collect()]
    assert got == [(1, "500", "9", 'Cup, "big"\nblue', "2", "2024-03-05 10:00:00", "1.50", "17.0", " UK "),
                   (2, "501", "9", None, "1", None, "1.50", None, None),
                   (3, "502", "9", "Cup", "1", "x", "2", "18", "FR")]


def test_clustered_store_prunes_by_status_and_refuses_an_empty_one(spark, scratch_dir):
    day = dt.date(2024, 3, 5)
    rows = [("2", "a", day, None), ("3", "a", day, "completed")]
    items = spark.createDataFrame([], ORDER_ITEMS_SCHEMA)
    back, _ = write_clustered_store(spark.createDataFrame(rows, ORDERS_SCHEMA), items, "clustered_statuses", scratch_dir + "/db")
    assert sorted(tuple(r) for r in back.collect()) == rows
    plan = back.filter("status = 'completed'")._jdf.queryExecution().executedPlan().toString()
    assert "= completed)" in plan.split("PartitionFilters: ")[1].split("PushedFilters")[0]
    empty = spark.createDataFrame([("1", "a", day, "")], ORDERS_SCHEMA)
    with pytest.raises(Exception, match="empty status"):
        write_clustered_store(empty, items, "clustered_refused", scratch_dir + "/refused")


def test_csv_to_parquet_missing_input_raises_and_writes_nothing(spark, scratch_dir):
    with pytest.raises(FileNotFoundError):
        files.csv_to_parquet(spark, scratch_dir + "/absent.csv", scratch_dir + "/out")
    assert not os.path.exists(scratch_dir + "/out")


def test_preferred_read_both_ways(spark, scratch_dir):
    df = spark.createDataFrame([(1, "a")], "n int, s string")
    with pytest.raises(FileNotFoundError):
        files.preferred_read(spark, scratch_dir + "/t")
    files.write_csv(df, scratch_dir + "/t.csv")
    assert files.preferred_read(spark, scratch_dir + "/t").collect() == [(1, "a")]
    spark.createDataFrame([(2, "b")], "n int, s string").write.parquet(scratch_dir + "/t.parquet")
    assert files.preferred_read(spark, scratch_dir + "/t").collect() == [(2, "b")]


def tiny_workbook() -> bytes:
    """A two-sheet workbook with shared strings, a skipped cell and a decoy second sheet."""
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel_ns = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {ns} {rel_ns}><sheets><sheet name="A" sheetId="1" r:id="r1"/>'
                                      f'<sheet name="B" sheetId="2" r:id="r2"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="r1" Target="worksheets/s1.xml"/><Relationship Id="r2" Target="worksheets/s2.xml"/>'
                   '</Relationships>')
        z.writestr("xl/sharedStrings.xml", f'<sst {ns}><si><t> name </t></si><si><t>n</t></si><si><r><t>Jo</t></r>'
                                          '<r><t>e</t></r></si></sst>')
        z.writestr("xl/worksheets/s1.xml", f'<worksheet {ns}><sheetData>'
                   '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c></row>'
                   '<row r="2"><c r="A2" t="s"><v>2</v></c><c r="B2"><v>3</v></c></row>'
                   '<row r="3"><c r="B3"><v>4.5</v></c></row>'
                   '<row r="4"><c r="A4" t="inlineStr"><is><t>Ann</t></is></c></row>'
                   '</sheetData></worksheet>')
        z.writestr("xl/worksheets/s2.xml", f'<worksheet {ns}><sheetData><row r="1"><c r="A1" t="inlineStr">'
                   '<is><t>ignored</t></is></c></row></sheetData></worksheet>')
    return buf.getvalue()


def test_workbook_reader(spark, scratch_dir):
    assert [*first_sheet_rows(tiny_workbook())][1] == ["Joe", 3.0]
    os.makedirs(scratch_dir + "/books")
    for i in range(3):
        with open(f"{scratch_dir}/books/b{i}.xlsx", "wb") as fh:
            fh.write(tiny_workbook())
    df = read_workbooks(spark, scratch_dir + "/books", files.T.StructType([
        files.T.StructField("name", files.T.StringType()), files.T.StructField("n", files.T.DoubleType())]))
    rows = sorted(((r["name"] or ""), r["n"] if r["n"] is not None else -1.0) for r in df.collect())
    assert rows == sorted([("Joe", 3.0), ("", 4.5), ("Ann", -1.0)] * 3)


def test_bulk_append_binds_by_position_and_fails_whole_load(spark, scratch_dir):
    table = "bulk_test.order_items"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS bulk_test LOCATION '{scratch_dir}/wh'")
    files.create_table(spark, table, ORDER_ITEMS_SCHEMA)
    good = spark.createDataFrame([(1, "o1", "p1", 2, Decimal("1.50")), (2, "o1", "p2", None, None)],
                                 ORDER_ITEMS_SCHEMA).toDF("a", "b", "c", "d", "e")
    files.write_csv(good, scratch_dir + "/good")
    assert files.bulk_append_csv(spark, scratch_dir + "/good", table).count() == 2
    bad = spark.createDataFrame([("3", "o2", "p1", "two", "1.00")], "a string, b string, c string, d string, e string")
    files.write_csv(bad, scratch_dir + "/bad")
    with pytest.raises(Exception):
        files.bulk_append_csv(spark, scratch_dir + "/bad", table)
    assert spark.table(table).count() == 2


def test_workbooks_are_parsed_in_flat_memory():
    def peak(rows: int) -> int:
        ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
        buf = io.BytesIO(tiny_workbook())
        with zipfile.ZipFile(buf) as old, zipfile.ZipFile(made := io.BytesIO(), "w", zipfile.ZIP_DEFLATED) as z:
            for name in old.namelist():
                if name != "xl/worksheets/s1.xml":
                    z.writestr(name, old.read(name))
            with z.open("xl/worksheets/s1.xml", "w") as part:
                part.write(f'<worksheet {ns}><sheetData><row><c t="s"><v>0</v></c><c t="s"><v>1</v></c></row>'.encode())
                for _ in range(rows // 1000):
                    part.write(b'<row><c t="s"><v>2</v></c><c><v>3</v></c></row>' * 1000)
                part.write(b"</sheetData></worksheet>")
        schema = files.T.StructType().add("name", files.T.StringType()).add("n", files.T.IntegerType())
        tracemalloc.start()
        assert sum(len(frame) for frame in workbook_frames(made.getvalue(), schema)) == rows
        most = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return most

    assert peak(100_000) < 1.5 * peak(10_000)


def test_create_store_tables_is_idempotent(spark, scratch_dir):
    from salesframe.sources.catalog import create_store_tables, parameterized_query
    names = create_store_tables(spark, "store_catalog_test", scratch_dir + "/catalog")
    assert create_store_tables(spark, "store_catalog_test", scratch_dir + "/catalog") == names
    assert spark.table("store_catalog_test.order_items").schema.simpleString() == ORDER_ITEMS_SCHEMA.simpleString()
    comment = [r for r in spark.sql("DESCRIBE TABLE store_catalog_test.order_items").collect()
               if r["col_name"] == "unit_price"][0]["comment"]
    assert "captured" in comment
    out = parameterized_query(spark, "SELECT COUNT(*) AS n FROM {t} WHERE id >= :lo", {"lo": 5}, t=spark.range(10))
    assert out.first()["n"] == 5
    injected = parameterized_query(spark, "SELECT :v AS v", {"v": "x' OR '1'='1"}).first()["v"]
    assert injected == "x' OR '1'='1"
