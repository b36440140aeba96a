"""Spreadsheet workbooks (.xlsx) read in parallel.

Spark has no workbook source, so the ``binaryFile`` source deals whole files out to the tasks
and each task parses its own workbooks, one after the other, with the standard library (a workbook is
a zip of XML parts): the first sheet, first row as header (names stripped),
shared and inline strings, numeric and boolean cells, and skipped cells as null.
Rows are returned under a declared schema. A workbook cannot be split, so the
parallelism comes from the number of files. Sheets are parsed as a stream, some thousand
rows at a time: beside the file itself, a task holds only the texts that its cells share.
"""

from __future__ import annotations

import io
import posixpath
import re
import sys
import zipfile
from array import array
from collections.abc import Iterator
from itertools import islice
from xml.etree import ElementTree

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Tasks carry this module's parsing code with them, so executors can run it without
# the package being installed on them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
_CELL_REF = re.compile(r"([A-Z]+)(\d+)")

#: Rows handed on at a time.
BATCH_ROWS = 5000


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{{{_NS['m']}}}t"))


def _elements(part, name: str) -> Iterator[ElementTree.Element]:
    """The elements ``name`` of an XML stream, each taken out of the tree once the next one is asked for."""
    inside, tag = [], f"{{{_NS['m']}}}{name}"
    for event, node in ElementTree.iterparse(part, ("start", "end")):
        if event == "start":
            inside.append(node)
            continue
        inside.pop()
        if node.tag == tag:
            yield node
            inside[-1].remove(node)


class SharedStrings:
    """The texts that cells refer to by number, held as UTF-8 in one piece of memory."""

    def __init__(self, part=None):
        self.texts, self.ends = bytearray(), array("Q", [0])
        for node in _elements(part, "si") if part else ():
            self.texts += _text(node).encode()
            self.ends.append(len(self.texts))

    def __getitem__(self, number: int) -> str:
        return self.texts[self.ends[number]:self.ends[number + 1]].decode()


def _cell_value(cell: ElementTree.Element, shared: SharedStrings):
    kind, value = cell.get("t", "n"), cell.findtext("m:v", None, _NS)
    if kind == "inlineStr":
        inline = cell.find("m:is", _NS)
        return _text(inline) if inline is not None else None
    if not value:
        return None
    if kind == "s":
        return shared[int(value)]
    if kind == "b":
        return value == "1"
    return value if kind in ("str", "e") else float(value)


def first_sheet_rows(content: bytes) -> Iterator[list]:
    """Rows of the first sheet, one by one, as lists of cell values (str, float, bool or None)."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        shared = SharedStrings()
        if "xl/sharedStrings.xml" in z.namelist():
            with z.open("xl/sharedStrings.xml") as part:
                shared = SharedStrings(part)
        sheet = ElementTree.fromstring(z.read("xl/workbook.xml")).find("m:sheets/m:sheet", _NS)
        rels = ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        target = next(r.get("Target") for r in rels if r.get("Id") == sheet.get(_REL))
        path = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
        with z.open(path) as part:
            for row in _elements(part, "row"):
                values: dict[int, object] = {}
                for pos, cell in enumerate(row.findall("m:c", _NS)):
                    ref = cell.get("r")
                    values[_column_index(_CELL_REF.match(ref)[1]) if ref else pos] = _cell_value(cell, shared)
                yield [values.get(i) for i in range(max(values, default=-1) + 1)]


def _convert(value, dtype: T.DataType):
    if value is None:
        return None
    if isinstance(dtype, T.StringType):
        if isinstance(value, float) and value.is_integer():
            return str(int(value))
        return str(value)
    if isinstance(dtype, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
        return int(float(value))
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return float(value)
    if isinstance(dtype, T.BooleanType):
        return bool(value)
    return value


def workbook_frames(content: bytes, schema: T.StructType) -> Iterator[pd.DataFrame]:
    """One workbook's first sheet as pandas frames of up to ``BATCH_ROWS`` rows with the schema's columns
    (matched by stripped header)."""
    rows = first_sheet_rows(content)
    header = [str(h).strip() if h is not None else "" for h in next(rows, [])]
    index = {name: i for i, name in enumerate(header)}
    while batch := [*islice(rows, BATCH_ROWS)]:
        frame = {}
        for f in schema.fields:
            i = index.get(f.name)
            column = pd.Series([_convert(r[i] if i is not None and i < len(r) else None, f.dataType) for r in batch], dtype=object)
            if isinstance(f.dataType, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
                column = column.astype("Int64")
            elif isinstance(f.dataType, (T.DoubleType, T.FloatType)):
                column = column.astype("float64")
            frame[f.name] = column
        yield pd.DataFrame(frame)


def read_workbooks(spark: SparkSession, path: str, schema: T.StructType, glob: str = "*.xlsx") -> DataFrame:
    """All rows of the first sheet of every workbook under ``path``, under ``schema``.

    A workbook is parsed in the task that reads it, so no file content is shuffled.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
             .option("recursiveFileLookup", "true").load(path).select("content"))

    def parse(batches):
        for batch in batches:
            for content in batch["content"]:
                yield from workbook_frames(bytes(content), schema)

    return files.mapInPandas(parse, schema)

