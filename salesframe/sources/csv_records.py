"""CSV files with line breaks inside fields, read by many tasks.

A line break ends a record only outside quotes, which a task that starts in the middle of a file can't
see. So the quotes of every split are counted first: an odd number of quotes before a split means that it
starts inside a field. Files whose lines all hold whole fields are then read as they are. Others are
copied with one record on each line, the pieces of records that reach over splits joined afterwards.

Quotes inside a field must be doubled and the field quoted, as RFC 4180 has it.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesframe.session import work_dir

#: Written in place of a line break and of the mark itself.
MARK = "\x1d"
LINE_BREAK = MARK + "1"
PLAIN_MARK = MARK + "0"

#: What a piece is: it goes on with an earlier split's record, or begins the file's header or a record. A split has them in this order.
GOES_ON, HEADER, BEGINS = range(3)


def physical_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the files at ``path`` with a number for their file and the offset of their split."""
    text = spark.read.option("lineSep", "\n").text(path)
    return text.select("value", F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"))


def count_quotes(lines: DataFrame) -> list:
    """Per split: whether its quotes are odd in number, how many lines hold an odd number, and whether lines end in CR LF."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    splits = lines.groupBy("file", "split").agg(
        (F.sum(quotes) % 2 == 1).alias("odd"), F.count_if(quotes % 2 == 1).alias("broken_lines"), F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("value").endswith("\r")).alias("returns"))
    return splits.orderBy("file", "split").collect()  # one row for each task that reads


def join_lines(lines: DataFrame, splits: list) -> DataFrame:
    """Each record as one line in ``value``.

    ``kind`` is 'record', or 'piece' for headers and parts of records that reach over splits; their lines start with
    file, split and what they are, parted by commas.
    """
    inside, files = {}, {}
    for row in splits:
        odd, count, returns = files.get(row.file, (False, 0, 0))
        inside[row.file, row.split] = odd
        files[row.file] = odd != row.odd, count + row.lines, returns + row.returns
    windows = {file for file, (_, count, returns) in files.items() if returns >= max(count - 1, 1)}  # the last line may lack an end

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, quoted, kind, held, rows = None, False, GOES_ON, [], []

        def close(complete: bool) -> None:
            text = LINE_BREAK.join(held)
            if held:
                rows.append((text, "record") if complete and kind == BEGINS else (f"{place[0]},{place[1]},{kind},{text}", "piece"))

        for batch in batches:
            columns = [batch[c].to_pylist() for c in ("value", "file", "split")]
            for quotes, text, *at in zip(pc.count_substring(batch["value"], '"').to_pylist(), *columns, strict=True):
                if at != place:
                    close(not quoted)
                    place, quoted, held = at, inside[tuple(at)], []
                    kind = GOES_ON if quoted else BEGINS if at[1] else HEADER
                elif not quoted:
                    close(True)
                    kind, held = BEGINS, []
                held.append((text.removesuffix("\r") if at[0] in windows else text).replace(MARK, PLAIN_MARK))
                quoted ^= quotes % 2 == 1
            yield pa.RecordBatch.from_arrays([pa.array([row[i] for row in rows], pa.string()) for i in range(2)], ["value", "kind"])
            rows.clear()
        close(not quoted)
        yield pa.RecordBatch.from_arrays([pa.array([row[i] for row in rows], pa.string()) for i in range(2)], ["value", "kind"])

    return lines.mapInArrow(join, "value string, kind string")


def join_pieces(pieces: DataFrame) -> DataFrame:
    """Whole records from the pieces at the borders of splits, two for each split at most; headers are left out."""
    fields = F.split("value", ",", 4)
    named = pieces.select(fields[0].alias("file"), fields[1].cast("bigint").alias("split"), fields[2].cast("int").alias("kind"),
                          fields[3].alias("text"))
    in_file = Window.partitionBy("file").orderBy("split", "kind")
    numbered = named.withColumn("record", F.sum((F.col("kind") > GOES_ON).cast("int")).over(in_file))
    joined = numbered.groupBy("file", "record").agg(
        F.max("kind").alias("kind"), F.sort_array(F.collect_list(F.struct("split", "text"))).alias("parts"))
    return joined.filter(F.col("kind") != HEADER).select(F.array_join("parts.text", LINE_BREAK).alias("value"))


def restored(text: Column) -> Column:
    """A field of a copied record as it was, with its line breaks."""
    return F.replace(F.replace(text, F.lit(LINE_BREAK), F.lit("\n")), F.lit(PLAIN_MARK), F.lit(MARK))


def one_line_records(spark: SparkSession, path: str) -> str | None:
    """A folder with the records of the CSV files at ``path``, one on each line and without headers.

    Their fields have to be ``restored``. None if no field holds a line break, so that the files can be read as they are.
    """
    lines = physical_lines(spark, path)
    splits = count_quotes(lines)
    if not any(row.broken_lines for row in splits):
        return None
    folder = f"{work_dir(spark, 'csv-records')}/records"
    join_lines(lines, splits).write.partitionBy("kind").text(folder)
    pieces = spark.read.schema("value string, kind string").option("lineSep", "\n").text(folder).filter("kind = 'piece'")
    join_pieces(pieces).write.mode("append").text(f"{folder}/kind=record")
    return f"{folder}/kind=record"
