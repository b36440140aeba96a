"""File readers and writers: header CSV, Parquet, preferred-format reads, CSV-to-Parquet
conversion and positional bulk appends into typed tables.

CSV is written and read RFC 4180 style: fields quoted when needed and quotes
doubled inside quoted fields (``escape='"'``), so text holding commas and
quotes survives a round trip.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesframe.sources.csv_records import one_line_records, restored

CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"',
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}

# Field texts that stand for a missing value.
MISSING_VALUES = ("", "NA", "N/A", "n/a", "<NA>", "#N/A", "#N/A N/A", "#NA", "NULL", "null", "None", "NaN", "nan",
                  "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN")

WHOLE_NUMBER = r"^[+-]?[0-9]{1,18}$"
NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _is_missing_path(err: AnalysisException) -> bool:
    text = str(err)
    return "PATH_NOT_FOUND" in text or "Path does not exist" in text


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             mode: str = "PERMISSIVE", text_columns: list[str] = (), multi_line: bool = True,
             missing: tuple[str, ...] = ()) -> DataFrame:
    """Header CSV. Without ``schema`` column types are inferred (one extra pass over the data), but
    ``text_columns`` stay text whatever they hold.

    Quoted fields may hold line breaks. One more pass tells whether any do; then the records are copied first, so
    that large files are split either way (see ``csv_records``). Turn ``multi_line`` off for files known to hold
    none, to save that pass.

    Field texts in ``missing`` (such as ``MISSING_VALUES``) are read as null before types are inferred;
    columns then become whole numbers, numbers or text. This can't be combined with a schema.
    """
    if schema is not None and missing:
        raise ValueError("missing values are only recognised where types are inferred")
    reader = spark.read.options(**CSV_OPTIONS).option("mode", mode)
    try:
        copy = one_line_records(spark, path) if multi_line else None
        if copy:
            names = reader.option("multiLine", True).csv(path).columns  # reads the first record only
            reader = reader.options(multiLine=False, header=False, lineSep="\n")
        else:
            copy = path

        def read(types: T.StructType | None, infer: bool = False) -> DataFrame:
            rows = (reader.schema(types) if types else reader.option("inferSchema", infer)).csv(copy)
            if copy == path:
                return rows
            if not rows.columns:  # nothing but headers
                return spark.createDataFrame([], T.StructType([T.StructField(n, T.StringType()) for n in names]))
            fields = [restored(F.col(quoted(f.name))) if isinstance(f.dataType, T.StringType) else F.col(quoted(f.name)) for f in rows.schema]
            return rows.select(*[field.alias(name) for field, name in zip(fields, types.names if types else names, strict=True)])

        if missing:
            return with_number_types(read(None), missing, text_columns)
        if schema is None:
            inferred = read(None, infer=True)
            if not set(text_columns) & set(inferred.columns):
                return inferred
            schema = T.StructType([T.StructField(f.name, T.StringType() if f.name in text_columns else f.dataType)
                                   for f in inferred.schema])
        return read(schema)
    except AnalysisException as err:
        if _is_missing_path(err):
            raise FileNotFoundError(path) from err
        raise


def with_number_types(text: DataFrame, missing: tuple[str, ...], text_columns: list[str] = ()) -> DataFrame:
    """Text columns without their ``missing`` values, as bigint or double where all other values are such numbers."""
    fields = [F.when(~F.col(quoted(c)).isin(*missing), F.col(quoted(c))) for c in text.columns]
    # One row: per column, whether all values are whole numbers and whether all are numbers; null if it has no value.
    found = text.agg(*[F.array(F.bool_and(f.rlike(WHOLE_NUMBER)), F.bool_and(f.rlike(NUMBER))) for f in fields]).first()
    types = ["string" if c in text_columns or not number else "bigint" if whole else "double"
             for c, (whole, number) in zip(text.columns, found, strict=True)]
    return text.select(*[f.cast(t).alias(c) for f, t, c in zip(fields, types, text.columns, strict=True)])


def quoted(name: str) -> str:
    """A column name with any text, dots and backticks included, as a reference."""
    return "`" + name.replace("`", "``") + "`"


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with header CSV files (one per partition)."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if _is_missing_path(err):
            raise FileNotFoundError(path) from err
        raise


def csv_to_parquet(spark: SparkSession, src: str, dst: str, text_columns: list[str] = (),
                   missing: tuple[str, ...] = ()) -> DataFrame:
    """Convert a header CSV (types, ``text_columns`` and ``missing`` as in ``read_csv``) to Parquet, overwriting ``dst``.

    A missing input raises ``FileNotFoundError`` before anything is written.
    Returns the written Parquet table.
    """
    df = read_csv(spark, src, text_columns=text_columns, missing=missing)
    df.write.mode("overwrite").parquet(dst)
    return spark.read.parquet(dst)


def preferred_read(spark: SparkSession, base: str, text_columns: list[str] = (),
                   missing: tuple[str, ...] = ()) -> DataFrame:
    """Read ``<base>.parquet`` when it exists, otherwise ``<base>.csv`` (as ``read_csv`` does, with inferred types)."""
    try:
        return read_parquet(spark, f"{base}.parquet")
    except FileNotFoundError:
        pass
    try:
        return read_csv(spark, f"{base}.csv", text_columns=text_columns, missing=missing)
    except FileNotFoundError as err:
        raise FileNotFoundError(f"neither {base}.parquet nor {base}.csv exists") from err


def create_table(spark: SparkSession, qualified_name: str, schema: T.StructType,
                 comments: dict[str, str] | None = None) -> None:
    """Create a typed Parquet table (and its database) if they do not exist yet."""
    database = qualified_name.rsplit(".", 1)[0] if "." in qualified_name else None
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    cols = []
    for f in schema.fields:
        comment = (comments or {}).get(f.name)
        cols.append(f"`{f.name}` {f.dataType.simpleString()}" + (f" COMMENT '{comment}'" if comment else ""))
    spark.sql(f"CREATE TABLE IF NOT EXISTS {qualified_name} ({', '.join(cols)}) USING parquet")


def bulk_append_csv(spark: SparkSession, src: str, table: str) -> DataFrame:
    """Append header CSV files to an existing typed table, binding columns by position.

    The files are parsed under the table's schema; header names are ignored. A row that
    does not parse fails the whole write, and a failed write commits nothing.
    Returns the table after the append.
    """
    schema = spark.table(table).schema
    rows = read_csv(spark, src, schema=schema, mode="FAILFAST")
    rows.write.insertInto(table)
    return spark.table(table)
