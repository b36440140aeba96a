"""Binary classifier building blocks: one-hot features, an exact stratified split,
standardization, logistic regression, and threshold and ranking metrics.

Feature levels, means and deviations are small metadata (a few numbers per
feature) and are the only values brought to the driver; rows stay distributed.
Metrics are aggregations; the ROC curve and its area come from distributed
prefix sums over distinct scores.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.ml.classification import (
    LogisticRegression,
    LogisticRegressionModel,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import ElementwiseProduct, OneHotEncoder, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesframe.operators.ordering import prefix_sums

MISSING_LEVEL = "NA"


@dataclass
class FeatureSpec:
    """Ordered model features: numeric columns first, then one dummy per kept level."""

    numeric: list[str]
    dummies: list[tuple[str, str]]  # (column, level) in output order
    means: dict[str, float] = field(default_factory=dict)
    scales: dict[str, float] = field(default_factory=dict)

    @property
    def names(self) -> list[str]:
        return self.numeric + [f"{c}_{level}" for c, level in self.dummies]

    def levels(self) -> dict[str, list[str]]:
        """The kept levels of each text column, in output order."""
        kept: dict[str, list[str]] = {}
        for column, level in self.dummies:
            kept.setdefault(column, []).append(level)
        return kept


def own_levels(df: DataFrame, categorical: list[str], ids: list[str]) -> DataFrame:
    """Long form: ``ids``, ``column_name`` and the row's ``level`` of that column (null as 'NA')."""
    filled = [F.coalesce(F.col(c), F.lit(MISSING_LEVEL)).alias(c) for c in categorical]
    return df.select(*ids, *filled).unpivot(ids, categorical, "column_name", "level")


def discover_features(df: DataFrame, numeric: list[str], categorical: list[str]) -> FeatureSpec:
    """Levels of each categorical column (nulls as 'NA'); the smallest level of each is dropped,
    and a one-level column gives no dummy."""
    by_col: dict[str, list[str]] = {c: [] for c in categorical}
    for row in own_levels(df, categorical, []).distinct().collect():
        by_col[row["column_name"]].append(row["level"])
    dummies = []
    for c in categorical:
        ordered = sorted(by_col[c], key=lambda s: [ord(ch) for ch in s])
        dummies += [(c, level) for level in ordered[1:]]
    return FeatureSpec(list(numeric), dummies)


def feature_matrix_long(df: DataFrame, numeric: list[str], categorical: list[str], id_col: str) -> DataFrame:
    """One row per (id, feature) with the raw feature value: the features of ``discover_features``.

    Each row's own levels meet a table of the kept levels, so levels never pass through the driver.
    """
    numbers = df.select(id_col, *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in numeric]).unpivot(
        [id_col], numeric, "feature", "value")
    levels = own_levels(df, categorical, []).distinct()
    smallest = levels.groupBy("column_name").agg(F.min("level").alias("smallest"))
    kept = levels.join(smallest, "column_name").filter("level > smallest").select(
        "column_name", F.col("level").alias("kept_level"))
    dummies = own_levels(df, categorical, [id_col]).join(kept, "column_name").select(
        id_col, F.concat("column_name", F.lit("_"), "kept_level").alias("feature"),
        (F.col("level") == F.col("kept_level")).cast("double").alias("value"))
    return numbers.unionByName(dummies)


#: Hexadecimal digits of a hash by which rows are counted before a split: 65,536 ranges for each class.
RANGE_DIGITS = 4


def stratified_split(df: DataFrame, label: str, id_col: str, test_fraction: float = 0.2,
                     seed: int = 42) -> DataFrame:
    """Add ``split`` ('train'/'test'), see ``split_column``."""
    return df.withColumn("split", split_column(df, label, id_col, test_fraction, seed))


def split_column(df: DataFrame, label: str, id_col: str, test_fraction: float = 0.2, seed: int = 42) -> Column:
    """'train' or 'test' for each row of ``df``, or of any table with its ``label`` and ``id_col``.

    The test part holds ceil(fraction * n) rows, shared among classes by their share with largest remainders.
    Rows are chosen by the rank of md5('<seed>:<id>') within their class, so the split depends only on seed and ids.

    Rows are counted by class and range of the hash. Only the range in which a class's share ends is put in order,
    to find its last test row; every row then tells by its own hash where it belongs. Ids must be unique and labels
    not null.
    """
    place = F.struct(F.md5(F.concat(F.lit(f"{seed}:"), F.col(id_col).cast("string"))).alias("hash"), F.col(id_col).alias("id"))
    keyed = df.select(F.col(label).alias("label"), place.alias("place"), F.substring(place["hash"], 1, RANGE_DIGITS).alias("range"))
    counts = keyed.groupBy("label", "range").agg(F.count(F.lit(1)).alias("n"))
    sizes = {r["label"]: r["n"] for r in counts.groupBy("label").agg(F.sum("n").alias("n")).collect()}  # a row for each class
    n = sum(sizes.values())
    total_test = math.ceil(test_fraction * n)
    quotas = {c: (n_c * total_test) // n for c, n_c in sizes.items()}
    remainders = sorted(sizes, key=lambda c: (-((sizes[c] * total_test) % n), str(c)))
    for c in remainders[: total_test - sum(quotas.values())]:
        quotas[c] += 1
    quota = F.broadcast(df.sparkSession.createDataFrame(
        list(quotas.items()), T.StructType([T.StructField("label", df.schema[label].dataType), T.StructField("quota", T.LongType())])))
    in_class = Window.partitionBy("label").orderBy("range")  # a row for each range
    last = counts.join(quota, "label").withColumn("up_to", F.sum("n").over(in_class)).filter(
        (F.col("up_to") >= F.col("quota")) & (F.col("up_to") - F.col("n") < F.col("quota")))
    border = keyed.join(F.broadcast(last.select("label", "range", (F.col("quota") - F.col("up_to") + F.col("n")).alias("rest"))), ["label", "range"])
    ranked = border.withColumn("rank", F.row_number().over(Window.partitionBy("label").orderBy("place")))
    ends = ranked.filter("rank = rest").select("label", "place").collect()  # a row for each class that has test rows
    chosen = F.lit(False)
    for row in ends:
        end = F.struct(F.lit(row["place"]["hash"]).alias("hash"), F.lit(row["place"]["id"]).cast(df.schema[id_col].dataType).alias("id"))
        chosen = chosen | ((F.col(label) == F.lit(row["label"])) & (place <= end))
    return F.when(chosen, "test").otherwise("train")


def feature_rows(df: DataFrame, spec: FeatureSpec, keep: list[str]) -> DataFrame:
    """``keep`` and ``features``: the raw values of ``spec.names`` as one vector, sparse where that is smaller.

    Numbers are zero-filled. A text column puts a 1 at its row's level, so the plan has a column for
    each source column and not for each level. Dropped and unknown levels give zeros.
    """
    levels = spec.levels()
    numbers = [f"__number{i}" for i in range(len(spec.numeric))]
    texts, codes, ones = ([f"__{kind}{i}" for i in range(len(levels))] for kind in ("text", "code", "ones"))
    rows = df.select(*keep, *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(n) for c, n in zip(spec.numeric, numbers)],
                     *[F.coalesce(F.col(c), F.lit(MISSING_LEVEL)).alias(t) for c, t in zip(levels, texts)])
    for kept, text, code in zip(levels.values(), texts, codes):
        # Levels without a code of their own share one further code, which the encoder drops.
        rows = StringIndexerModel.from_labels(kept, text, outputCol=code, handleInvalid="keep").transform(rows)
    if levels:
        rows = OneHotEncoder(inputCols=codes, outputCols=ones, dropLast=True).fit(rows).transform(rows)
    return VectorAssembler(inputCols=numbers + ones, outputCol="features").transform(rows).select(*keep, "features")


def fit_scaling(features: DataFrame, spec: FeatureSpec) -> FeatureSpec:
    """``spec`` with the means and population deviations of ``features`` (1 where the deviation is 0)."""
    summary = Summarizer.metrics("mean", "variance", "count").summary(F.col("features")).alias("s")
    mean, variance, n = features.select(summary).select("s.mean", "s.variance", "s.count").first()
    scales = [math.sqrt(v * (n - 1) / n) or 1.0 for v in variance]  # the summary divides by n - 1
    return FeatureSpec(spec.numeric, spec.dummies, dict(zip(spec.names, map(float, mean))), dict(zip(spec.names, scales)))


def scaled(features: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Add ``scaled``: the features divided by their deviations. Zeros stay zeros, so vectors stay sparse."""
    factors = Vectors.dense([1.0 / spec.scales[name] for name in spec.names])
    return ElementwiseProduct(scalingVec=factors, inputCol="features", outputCol="scaled").transform(features)


def fit_logistic(features: DataFrame, spec: FeatureSpec, label: str, c: float = 1.0,
                 max_iter: int = 1000) -> LogisticRegressionModel:
    """L2-penalized logistic regression with intercept on standardized features.

    The objective ``0.5 * |w|^2 + C * sum(log loss)`` divided by ``C * n`` is MLlib's
    ``mean(log loss) + regParam / 2 * |w|^2`` with ``regParam = 1 / (C * n)``. The intercept carries
    no penalty, so it takes up the means and the features need only be scaled.
    """
    lr = LogisticRegression(featuresCol="scaled", labelCol=label, regParam=1.0 / (c * features.count()),
                            elasticNetParam=0.0, standardization=False, fitIntercept=True,
                            maxIter=max_iter, tol=1e-7)
    return lr.fit(scaled(features, spec).select("scaled", F.col(label).cast("double").alias(label)))


def centred_intercept(model: LogisticRegressionModel, spec: FeatureSpec) -> float:
    """The intercept of the logistic model for features with their means taken off."""
    return float(model.intercept + sum(w * spec.means[n] / spec.scales[n] for n, w in zip(spec.names, model.coefficients.toArray())))


def fit_balanced_trees(features: DataFrame, label: str, seed: int = 42) -> RandomForestClassificationModel:
    """A random forest on the raw features in whose training both classes carry equal total weight."""
    sizes = {r[label]: r["n"] for r in features.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(sizes.values())
    weight = F.when(F.col(label) == 1, total / (2.0 * sizes.get(1, total))).otherwise(total / (2.0 * sizes.get(0, total)))
    rows = features.select("features", F.col(label).cast("double").alias(label), weight.alias("weight"))
    forest = RandomForestClassifier(featuresCol="features", labelCol=label, weightCol="weight", numTrees=60,
                                    maxDepth=7, minInstancesPerNode=5, seed=seed)
    return forest.fit(rows)


def with_probability(model: LogisticRegressionModel | RandomForestClassificationModel, rows: DataFrame,
                     keep: list[str]) -> DataFrame:
    """``keep``, the model's ``churn_probability`` of class 1, and the class at threshold 0.5."""
    probability = vector_to_array("probability")[1]
    return model.transform(rows).select(*keep, probability.alias("churn_probability"),
                                        (probability > 0.5).cast("int").alias("churn_predicted"))


def _ratio(a: Column, b: Column) -> Column:
    """a / b as double, 0 when b is 0."""
    return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))


def classification_metrics(scored: DataFrame, predicted: str, label: str) -> DataFrame:
    """Confusion counts, accuracy, and precision and recall of class 1 (0 when undefined)."""
    p, y = F.col(predicted), F.col(label)
    counts = scored.agg(
        F.count_if((p == 1) & (y == 1)).alias("true_positives"),
        F.count_if((p == 1) & (y == 0)).alias("false_positives"),
        F.count_if((p == 0) & (y == 0)).alias("true_negatives"),
        F.count_if((p == 0) & (y == 1)).alias("false_negatives"))
    tp, fp, tn, fn = (F.col(c) for c in ("true_positives", "false_positives", "true_negatives", "false_negatives"))
    return counts.select("*",
                         _ratio(tp + tn, tp + fp + tn + fn).alias("accuracy"),
                         _ratio(tp, tp + fp).alias("precision"),
                         _ratio(tp, tp + fn).alias("recall"))


def score_groups(scored: DataFrame, score: str, label: str) -> DataFrame:
    """Per distinct score, descending: positives and negatives at it and strictly above it."""
    groups = scored.groupBy(F.col(score).alias("score")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg"),
        F.lit(1).alias("one"))
    return prefix_sums(groups, [F.col("score").desc()], ["pos", "neg", "one"])


def roc_curve(scored: DataFrame, score: str, label: str, groups: DataFrame | None = None) -> DataFrame:
    """ROC points: point 0 at (0, 0), then one point per distinct score, descending, with the
    rates of scores at or above it. Tied scores form one point; no point is dropped.
    ``groups`` may pass in ``score_groups`` computed once for both the curve and its area."""
    groups = groups if groups is not None else score_groups(scored, score, label)
    totals = groups.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    g = groups.crossJoin(F.broadcast(totals))  # one-row totals
    points = g.select(
        (F.col("one_before") + 1).cast("int").alias("point"),
        F.col("score").alias("threshold"),
        F.try_divide((F.col("neg_before") + F.col("neg")).cast("double"), F.col("N").cast("double")).alias("fpr"),
        F.try_divide((F.col("pos_before") + F.col("pos")).cast("double"), F.col("P").cast("double")).alias("tpr"))
    origin = scored.sparkSession.createDataFrame([(0, None, 0.0, 0.0)], points.schema)
    return origin.unionByName(points)


def roc_auc(scored: DataFrame, score: str, label: str, groups: DataFrame | None = None) -> DataFrame:
    """Area under the ROC curve by trapezoids: the chance a positive outscores a negative,
    ties counting one half."""
    groups = groups if groups is not None else score_groups(scored, score, label)
    return groups.agg(
        F.try_divide(F.sum(F.col("neg") * (F.col("pos_before") + F.col("pos") / 2.0)),
                     F.sum("pos").cast("double") * F.sum("neg").cast("double")).alias("auc"))
