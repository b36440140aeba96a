"""Nearest neighbours by inner product through multi-index hashing.

Learned rotations turn vectors into binary codes, cut into byte-long substrings that are each
indexed. If two codes are within a radius, at least one of their substrings is within the
radius divided by the number of substrings (pigeonhole), so probing the indexes that far
retrieves every code within the radius. Those are ranked by their original vectors.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesframe.llm.tables import read_rows
from salesframe.llm.vectors import one_row_per_id, sample_vectors, stacked, usable
from salesframe.session import checkpoint_dir

NEIGHBOURS = 20
QUERY_STEP = 20
CODE_BITS = 128

#: Share of a sample's true neighbours that the learned radius must hold.
SAMPLE_RECALL = 0.97

#: Bits in which two bytes differ.
BITS_APART = np.bitwise_count(np.arange(256, dtype=np.uint8)[:, None] ^ np.arange(256, dtype=np.uint8)[None, :])

#: Index rows and queries that meet in one task.
INDEX_ROWS = 8192
QUERY_ROWS = 2048


def augmented(vectors: np.ndarray, longest: float, query: bool = False) -> np.ndarray:
    """Unit vectors whose angles follow the inner product also where lengths differ.

    An extra component fills indexed vectors up to the ``longest`` length; queries are only scaled.
    """
    squares = (vectors ** 2).sum(axis=1)
    if query:
        return np.column_stack([vectors / np.sqrt(squares)[:, None], np.zeros(len(vectors))])
    return np.column_stack([vectors, np.sqrt(np.maximum(longest ** 2 - squares, 0))]) / longest


def learn_rotations(points: np.ndarray, bits: int, rounds: int = 20) -> np.ndarray:
    """Directions whose signs are the code's bits: rotations fitted to lose little when only signs are kept.

    Each alternates between the signs under the rotation and the rotation closest to those signs
    (iterative quantisation), from a start of its own, until there are ``bits`` directions.
    """
    size, random, found = points.shape[1], np.random.default_rng(0), []
    while sum(x.shape[1] for x in found) < bits:
        rotation = np.linalg.qr(random.standard_normal((size, size)))[0]
        for _ in range(rounds):
            signs = np.where(points @ rotation >= 0, 1.0, -1.0)
            left, _, right = np.linalg.svd(points.T @ signs)
            rotation = left @ right
        found.append(rotation)
    return np.hstack(found)[:, :bits]


def codes_of(vectors: np.ndarray, rotations: np.ndarray) -> np.ndarray:
    """Binary codes as rows of bytes."""
    return np.packbits(vectors @ rotations >= 0, axis=1)


def learn_radius(points: np.ndarray, longest: float, rotations: np.ndarray, neighbours: int, recall: float) -> int:
    """The Hamming radius that holds ``recall`` of the sample's true neighbours.

    Neighbours in the whole table are nearer than in a sample, so the radius errs on the safe side.
    """
    queries = points[:256]
    scores = queries @ points.T
    np.fill_diagonal(scores, -np.inf)
    count = min(neighbours, len(points) - 1)
    if count < 1:
        return 0
    nearest = np.argpartition(-scores, count - 1, axis=1)[:, :count]
    asked, held = codes_of(augmented(queries, longest, True), rotations), codes_of(augmented(points, longest), rotations)
    apart = np.bitwise_count(asked[:, None, :] ^ held[nearest]).sum(axis=2, dtype=int)
    return int(np.quantile(apart, recall, method="higher"))


class SubstringIndex:
    """Numbers of binary codes, listed by the value of each of their byte-long substrings."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.rows = np.argsort(codes, axis=0, kind="stable").T.ravel()
        self.sizes = np.stack([np.bincount(substring, minlength=256) for substring in codes.T])
        self.ends = self.sizes.cumsum().reshape(self.sizes.shape)

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Numbers of all codes within ``radius`` bits of ``code``, in order.

        At least one of their substrings is within the radius divided by the number of substrings;
        only the lists of such values are read.
        """
        probed = BITS_APART[code] <= radius // len(code)
        sizes, ends = self.sizes[probed], self.ends[probed]
        total = sizes.cumsum()
        listed = self.rows[np.arange(total[-1]) + np.repeat(ends - total, sizes)]
        met = np.zeros(len(self.codes), bool)
        met[listed] = True
        at = np.flatnonzero(met)
        return at[np.bitwise_count(self.codes[at] ^ code).sum(axis=1, dtype=int) <= radius]


def search_part(part: pd.DataFrame, longest: float, rotations: np.ndarray, radius: int, neighbours: int) -> pd.DataFrame:
    """The nearest indexed vectors of each query among those that meet here."""
    asking = part["asks"].to_numpy()
    held, asked = part[~asking], part[asking]
    if held.empty or asked.empty:
        return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
    keys, vectors, queries = held["vec_id"].to_numpy(), stacked(held["embedding"]), stacked(asked["embedding"])
    codes, wanted = codes_of(augmented(vectors, longest), rotations), codes_of(augmented(queries, longest, True), rotations)
    index, found = SubstringIndex(codes), []
    for key, query, code in zip(asked["vec_id"], queries, wanted, strict=True):
        own, near = np.flatnonzero(keys == key), radius
        while True:
            at = np.setdiff1d(index.within(code, near), own, assume_unique=True)
            if len(at) >= min(neighbours, len(keys) - len(own)):
                break
            near += len(code)  # too few codes within the radius: probe one step further
        scores = np.einsum("ij,j->i", vectors[at], query)
        if len(at) > neighbours:
            least = np.partition(scores, len(at) - neighbours)[len(at) - neighbours]
            at, scores = at[scores >= least], scores[scores >= least]
        best = np.lexsort((keys[at], -scores))[:neighbours]
        found.append(pd.DataFrame({"query_id": key, "vec_id": keys[at][best], "score": scores[best]}))
    return pd.concat(found)


def nearest_vectors(rows: DataFrame, queries: DataFrame, neighbours: int = NEIGHBOURS, bits: int = CODE_BITS,
                    recall: float = SAMPLE_RECALL) -> DataFrame:
    """The ``neighbours`` largest inner products of each query with the rows of the table.

    Both have vec_id and embedding; a row is never its own query's neighbour. Returns query_id, rank
    (from 1), vec_id and score, the inner product of the original vectors in double precision; ties go
    to the smaller vec_id. A query with fewer candidates gets all of them. Vectors that are null, zero,
    hold null or non-finite components, or differ in length from most take no part, nor do rows without
    an id; rows that share an id count as one, with the smallest of their vectors. Rotations and radius
    are learned from a bounded sample; every row is indexed.
    """
    checkpoint_dir(rows.sparkSession)
    valid = one_row_per_id(rows.filter(usable("embedding")), "embedding")
    points = sample_vectors(valid, "vec_id", "embedding")
    size = points.shape[1]
    fitting = F.size("embedding") == size
    length = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))
    count, longest = valid.filter(fitting).agg(F.count("*"), F.max(length)).first()
    asked = one_row_per_id(queries.filter(usable("embedding") & fitting), "embedding")
    if not count:
        return asked.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0.0).alias("score")).limit(0)
    rotations = learn_rotations(augmented(points, longest), bits)
    radius = learn_radius(points, longest, rotations, neighbours, recall)
    index_parts, query_parts = math.ceil(count / INDEX_ROWS), math.ceil(asked.count() / QUERY_ROWS)

    def dealt(parts: int, name: str):
        return F.pmod(F.xxhash64("vec_id", F.lit(name)), F.lit(max(parts, 1))).cast("int").alias(name)

    def every(parts: int, name: str):
        return F.explode(F.sequence(F.lit(0), F.lit(max(parts, 1) - 1))).alias(name)

    meeting = valid.filter(fitting).select("*", F.lit(False).alias("asks"), dealt(index_parts, "index_part"), every(
        query_parts, "query_part")).unionByName(asked.select("*", F.lit(True).alias("asks"), dealt(
            query_parts, "query_part"), every(index_parts, "index_part")))
    found = meeting.groupBy("index_part", "query_part").applyInPandas(
        lambda part: search_part(part, longest, rotations, radius, neighbours), "query_id bigint, vec_id bigint, score double")
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= neighbours).select(
        "query_id", "rank", "vec_id", "score")


def run_vector_search(spark: SparkSession, base: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth embedding among all others."""
    rows = read_rows(spark, base, "embeddings", "vec_id", "embedding")
    return nearest_vectors(rows, rows.filter(F.col("vec_id") % QUERY_STEP == 0))
