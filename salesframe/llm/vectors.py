"""Checks and bounded samples of embedding tables."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Vectors from which codebooks and rotations are learned; every vector is indexed with them.
SAMPLE_VECTORS = 8192


def usable(vector: str) -> Column:
    """Whether a vector is neither null nor zero and has only finite components."""
    value = F.col(vector)
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(value.isNotNull() & finite & F.exists(value, lambda x: x != 0), F.lit(False))


def one_row_per_id(rows: DataFrame, *columns: str) -> DataFrame:
    """vec_id and ``columns``, once for each id: of rows that share an id the smallest stays. Rows without an id are left out."""
    smallest = rows.filter(F.col("vec_id").isNotNull()).groupBy("vec_id").agg(F.min(F.struct(*columns)).alias("row"))
    return smallest.select("vec_id", *[F.col("row")[c].alias(c) for c in columns])


def sample_vectors(rows: DataFrame, key: str, vector: str, most: int = SAMPLE_VECTORS) -> np.ndarray:
    """Up to ``most`` vectors in the order of a hash of their key, as doubles; those of the commonest length."""
    drawn = rows.orderBy(F.xxhash64(key, F.lit("sample")), key).select(vector).limit(most).collect()
    found = [np.array(row[0], np.float64) for row in drawn]
    lengths = [len(x) for x in found]
    common = max(sorted(set(lengths)), key=lengths.count, default=0)
    kept = [x for x in found if len(x) == common]
    return np.array(kept).reshape(len(kept), common)


def stacked(vectors) -> np.ndarray:
    """Equally long vectors of a pandas column as a matrix of doubles."""
    return np.stack(vectors.to_numpy()).astype(np.float64)
