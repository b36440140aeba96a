"""CSV files whose fields hold line breaks, read in many splits, against Spark's reader of whole files."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from salesframe.sources import files

#: Made-up records: line breaks, quotes, commas, blank lines in fields, marks that the copy uses, a long field.
NOTES = ['two\nlines', 'a "quoted" word', '"\n"', '\n\n', 'plain', 'x,\ny', "\x1d1 \x1d0\n\x1d", "long\n" * 40, 'ends in a quote"', ""]


@pytest.fixture()
def small_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    yield
    for name in ("maxPartitionBytes", "openCostInBytes"):
        spark.conf.unset(f"spark.sql.files.{name}")


def write_files(folder, header, end):
    """Two files with their own headers; the second one's records come in another order."""
    os.makedirs(folder)
    for name, notes in (("a", NOTES * 3), ("b", NOTES[::-1])):
        lines = [header] + [f'{number},"{note.replace(chr(34), chr(34) * 2)}",{number / 4}' for number, note in enumerate(notes)]
        with open(f"{folder}/{name}.csv", "w", newline="") as file:
            file.write(end.join(line.replace("\n", end) for line in lines))


@pytest.mark.parametrize("end", ["\n", "\r\n"])
@pytest.mark.parametrize("header", ["n,note,part", '"n","no\nte","part"'])
def test_rows_equal_those_of_whole_files(spark, scratch_dir, small_splits, header, end):
    write_files(f"{scratch_dir}/csv", header, end)
    whole = spark.read.options(**files.CSV_OPTIONS, multiLine=True, inferSchema=True).csv(f"{scratch_dir}/csv")
    split = files.read_csv(spark, f"{scratch_dir}/csv")
    assert split.dtypes == whole.dtypes
    assert sorted(split.collect(), key=str) == sorted(whole.collect(), key=str) and whole.count() == 4 * len(NOTES)
    typed = files.read_csv(spark, f"{scratch_dir}/csv", schema=whole.schema, mode="FAILFAST")
    assert sorted(typed.collect(), key=str) == sorted(whole.collect(), key=str)


def test_one_file_is_read_by_several_tasks(spark, scratch_dir, small_splits):
    write_files(f"{scratch_dir}/broken", "n,note,part", "\n")
    spark.range(500).selectExpr("id", "'no break' as note").coalesce(1).write.options(header=True).csv(f"{scratch_dir}/even")
    for folder in ("broken", "even"):
        assert files.read_csv(spark, f"{scratch_dir}/{folder}").select(F.spark_partition_id()).distinct().count() > 3


def test_a_header_alone_gives_no_rows(spark, scratch_dir):
    os.makedirs(f"{scratch_dir}/csv")
    with open(f"{scratch_dir}/csv/a.csv", "w") as file:
        file.write('"a\nb",c\n')
    found = files.read_csv(spark, f"{scratch_dir}/csv")
    assert found.columns == ["a\nb", "c"] and found.count() == 0
