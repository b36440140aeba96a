"""Cleaning and profiling of the subscriber churn table.

Cleaning removes exact duplicate rows first, strips header names, coerces the
charge and tenure columns to numbers (unparseable text becomes null), fills a
missing total charge with monthly charge times tenure (rounded half to even to
cents), and adds ``Churn`` and ``ChurnBinary`` from the first column whose name
contains "churn". The profile queries summarize the de-duplicated table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesframe.functions.text import parse_double, strip
from salesframe.operators import profiling as P
from salesframe.session import checkpoint_dir, work_dir
from salesframe.sources.files import write_csv
from salesframe.sources.store import read_store, read_subscribers

# Both spellings of the columns that cleaning coerces: the table's and the
# workbook's original headers.
TOTAL_CHARGES = ("total_charges", "TotalCharges", "Total Charges")
MONTHLY_CHARGES = ("monthly_charges", "MonthlyCharges", "Monthly Charges")
TENURE = ("tenure_months", "tenure", "Tenure Months")
LABEL_TOKEN = "churn"
BINARY_TEXT = ("0", "1", "0.0", "1.0")

ID_COLUMN = "customer_id"
CONTRACT = "contract"
LABEL = "churn_label"
REASON = "churn_reason"


def _first_present(df: DataFrame, names: tuple[str, ...]) -> str | None:
    return next((n for n in names if n in df.columns), None)


def coerce_numeric(df: DataFrame, names: tuple[str, ...]) -> DataFrame:
    """Parse the first present column of ``names`` as a number if it is text; absent columns are skipped."""
    col = _first_present(df, names)
    if col is None or not isinstance(df.schema[col].dataType, T.StringType):
        return df
    return df.withColumn(col, parse_double(col))


def impute_total_charges(df: DataFrame) -> DataFrame:
    """A null total charge becomes monthly charge x tenure, rounded half to even to 2 places."""
    total, monthly, tenure = (_first_present(df, n) for n in (TOTAL_CHARGES, MONTHLY_CHARGES, TENURE))
    if not (total and monthly and tenure):
        return df
    return df.withColumn(total, F.coalesce(
        F.col(total), F.bround(F.col(monthly).cast("double") * F.col(tenure).cast("double"), 2)))


def label_from_text(col: Column) -> Column:
    """1 for exactly 'Yes', 0 for exactly 'No' after stripping, otherwise null."""
    s = strip(col)
    return F.when(s == "Yes", F.lit(1)).when(s == "No", F.lit(0))


def normalize_label(df: DataFrame, token: str = LABEL_TOKEN) -> DataFrame:
    """Add ``Churn`` (text) and ``ChurnBinary`` (int) from the first column whose name contains ``token``.

    A numeric column gives its truncated value and that value as text. A text column whose
    stripped values are all 0/1 (as 0, 1, 0.0 or 1.0) gives 'Yes'/'No'. Any other text column
    gives its stripped value, with 1 for exactly 'Yes', 0 for exactly 'No', else null.
    The branch is chosen for the whole column, by one small aggregate.
    """
    matches = P.columns_matching(df, token)
    if not matches:
        return df
    col = matches[0]
    dtype = df.schema[col].dataType
    if isinstance(dtype, P.NUMERIC_TYPES):
        binary = F.col(col).cast("double").cast("int")
        return df.withColumns({"Churn": binary.cast("string"), "ChurnBinary": binary})
    stripped = strip(col)
    outside = df.agg(F.count_if(stripped.isNotNull() & ~stripped.isin(*BINARY_TEXT)).alias("n")).first()["n"]
    if outside == 0:
        binary = stripped.cast("double").cast("int")
        return df.withColumns({"Churn": F.when(binary == 1, "Yes").when(binary == 0, "No"),
                               "ChurnBinary": binary})
    return df.withColumns({"Churn": stripped, "ChurnBinary": label_from_text(F.col(col))})


def clean_churn_table(df: DataFrame) -> DataFrame:
    """Duplicates removed, names stripped, charges and tenure coerced, totals imputed, label added."""
    out = P.trim_column_names(P.drop_duplicate_rows(df))
    out = coerce_numeric(out, TOTAL_CHARGES)
    out = coerce_numeric(out, TENURE)
    out = impute_total_charges(out)
    return normalize_label(out)


def clean_summary(clean: DataFrame) -> DataFrame:
    """The cleaned table's summary as rows of (measure, value, amount): row and column counts,
    the count of each cleaned ``Churn`` value (nulls kept as their own row) and the churn rate
    (mean of ``ChurnBinary`` over labelled rows)."""
    totals = clean.agg(F.count(F.lit(1)).cast("double").alias("rows"),
                       F.avg("ChurnBinary").cast("double").alias("rate"))
    shape = totals.select(F.explode(F.array(
        F.struct(F.lit("rows").alias("measure"), F.lit(None).cast("string").alias("value"),
                 F.col("rows").alias("amount")),
        F.struct(F.lit("columns").alias("measure"), F.lit(None).cast("string").alias("value"),
                 F.lit(float(len(clean.columns))).alias("amount")),
        F.struct(F.lit("churn_rate").alias("measure"), F.lit(None).cast("string").alias("value"),
                 F.col("rate").alias("amount")))).alias("s")).select("s.*")
    counts = P.value_counts(clean, "Churn").select(
        F.lit("churn_count").alias("measure"), F.col("Churn").alias("value"),
        F.col("count").cast("double").alias("amount"))
    return shape.unionByName(counts)


def deduplicated(df: DataFrame, *columns: str) -> DataFrame:
    """Each account once with ``columns``. Rows of equal id are copies, so the scan and the
    shuffle carry the id and the columns that are needed, and no others."""
    return df.select(ID_COLUMN, *[c for c in columns if c != ID_COLUMN]).distinct()


def churn_label_counts(df: DataFrame, label: str = LABEL) -> DataFrame:
    return P.value_counts(deduplicated(df, label), label).select(label, F.col("count").alias("accounts"))


def churn_rate(df: DataFrame, label: str = LABEL) -> DataFrame:
    lab = label_from_text(F.col(label))
    return deduplicated(df, label).agg(
        F.count(F.lit(1)).alias("accounts"), F.count(lab).alias("labelled"),
        F.count_if(lab == 1).alias("churned"), F.avg(lab).cast("double").alias("churn_rate"))


def churn_rate_by(df: DataFrame, by: str = CONTRACT, label: str = LABEL) -> DataFrame:
    lab = label_from_text(F.col(label))
    rated = deduplicated(df, by, label).select(by, lab.alias("_label")).filter(
        F.col(by).isNotNull() & F.col("_label").isNotNull())
    return rated.groupBy(by).agg(F.count(F.lit(1)).alias("accounts"),
                                 F.avg("_label").cast("double").alias("churn_rate"))


def contract_churn_crosstab(df: DataFrame, by: str = CONTRACT, label: str = LABEL) -> DataFrame:
    pairs = deduplicated(df, by, label).select(by, strip(label).alias("churn")).filter(
        F.col(by).isNotNull() & F.col("churn").isNotNull())
    return pairs.groupBy(by, "churn").agg(F.count(F.lit(1)).alias("accounts"))


def top_churn_reasons(df: DataFrame, k: int = 3, reason: str = REASON) -> DataFrame:
    counts = P.value_counts(deduplicated(df, reason), reason, dropna=True).select(
        F.col(reason).alias("reason"), F.col("count").alias("accounts"))
    return P.top_values(counts, "reason", "accounts", k).select("reason", "accounts",
                                                                F.col("rank").cast("int"))


def monthly_charges_density(df: DataFrame, points: int = 200) -> DataFrame:
    d = deduplicated(df, "monthly_charges", LABEL).withColumn("churn", strip(LABEL))
    return P.kde_by_group(d, "monthly_charges", "churn", points)


CORRELATION_EXCLUDE = ("count",)


def run_churn_clean(spark: SparkSession, base: str) -> DataFrame:
    """Clean the table once, save it as a header CSV (overwriting) and print the summary with the label counts."""
    checkpoint_dir(spark)
    clean = clean_churn_table(read_subscribers(spark, base)).checkpoint()
    write_csv(clean, work_dir(spark, "churn-clean"))
    clean_summary(clean).show(truncate=False)
    return clean


def run_churn_clean_summary(spark: SparkSession, base: str) -> DataFrame:
    return clean_summary(clean_churn_table(read_subscribers(spark, base)))


def run_categorical_levels(spark: SparkSession, base: str) -> DataFrame:
    df = read_subscribers(spark, base)
    return P.categorical_levels(df, P.text_columns(df, exclude=(ID_COLUMN, "total_charges")))


def run_table_overview(spark: SparkSession, base: str) -> DataFrame:
    df = read_subscribers(spark, base)
    df.limit(5).show(truncate=20)
    return P.table_overview(df)


def run_describe_numeric(spark: SparkSession, base: str) -> DataFrame:
    df = read_subscribers(spark, base)
    columns = P.numeric_columns(df)
    return P.describe_numeric(deduplicated(df, *columns), columns)


def run_describe_categorical(spark: SparkSession, base: str) -> DataFrame:
    df = read_subscribers(spark, base)
    columns = P.text_columns(df)
    return P.describe_categorical(deduplicated(df, *columns), columns)


def run_column_cardinality(spark: SparkSession, base: str) -> DataFrame:
    df = read_subscribers(spark, base)
    return P.column_cardinality(df, P.text_columns(df))


def run_churn_label_counts(spark: SparkSession, base: str) -> DataFrame:
    return churn_label_counts(read_subscribers(spark, base))


def run_churn_rate(spark: SparkSession, base: str) -> DataFrame:
    return churn_rate(read_subscribers(spark, base))


def run_churn_rate_by_contract(spark: SparkSession, base: str) -> DataFrame:
    return churn_rate_by(read_subscribers(spark, base))


def run_contract_churn_crosstab(spark: SparkSession, base: str) -> DataFrame:
    return contract_churn_crosstab(read_subscribers(spark, base))


def run_top_churn_reasons(spark: SparkSession, base: str) -> DataFrame:
    return top_churn_reasons(read_subscribers(spark, base))


def run_tenure_histogram(spark: SparkSession, base: str) -> DataFrame:
    return P.histogram(deduplicated(read_subscribers(spark, base), "tenure_months"), "tenure_months", 30)


def run_monthly_charges_histogram(spark: SparkSession, base: str) -> DataFrame:
    return P.histogram(deduplicated(read_subscribers(spark, base), "monthly_charges"), "monthly_charges", 30)


def run_monthly_charges_density(spark: SparkSession, base: str) -> DataFrame:
    return monthly_charges_density(read_subscribers(spark, base))


def run_correlation_matrix(spark: SparkSession, base: str) -> DataFrame:
    df = read_subscribers(spark, base)
    columns = P.numeric_columns(df, exclude=CORRELATION_EXCLUDE)
    return P.correlation_matrix(deduplicated(df, *columns), columns)


def run_approx_numeric_quartiles(spark: SparkSession, base: str) -> DataFrame:
    items = read_store(spark, base).items
    return P.approx_quartiles(items, ["quantity", "unit_price"])
