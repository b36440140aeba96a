"""Near-duplicate embeddings by an inverted multi-index.

Two codebooks, one for each half of the vector, form a product grid of cells. A vector lies in
the cell of its nearest codewords and visits neighbouring cells, nearest first (multi-sequence
traversal), until the recall target is reached. Vectors that meet in a cell are compared exactly.
Equal vectors take part once, with their number.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesframe.llm.components import connected_components
from salesframe.llm.tables import read_rows
from salesframe.llm.vectors import one_row_per_id, sample_vectors, stacked, usable
from salesframe.session import checkpoint_dir

COSINE = 0.98
RECALL = 0.9999

#: Least codewords of a half; their number grows with the table so that cells keep their size.
LEAST_CODEWORDS = 4
ROWS_PER_CODEWORD_PAIR = 16_384

#: Vectors of a cell that are compared in one go; larger cells are compared part by part.
PART_ROWS = 1024


def learn_codebook(points: np.ndarray, codewords: int, rounds: int = 12) -> np.ndarray:
    """Codewords by k-means from evenly spread starting points; fewer where points repeat."""
    centres = np.unique(points[np.linspace(0, len(points) - 1, min(codewords, len(points))).astype(int)], axis=0)
    for _ in range(rounds):
        nearest = squared_distances(points, centres).argmin(axis=1)
        centres = np.unique(np.array([points[nearest == i].mean(axis=0) for i in np.unique(nearest)]), axis=0)
    return centres


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (points ** 2).sum(axis=1)[:, None] - 2 * points @ centres.T + (centres ** 2).sum(axis=1)[None, :]


def edge_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """How far each point is from the border between its own codeword's region and each other one's."""
    distances = squared_distances(points, centres)
    own = distances.argmin(axis=1)
    apart = np.sqrt(np.maximum(squared_distances(centres, centres), 1e-300))[own]
    edges = (distances - distances.min(axis=1)[:, None]) / (2 * apart)
    edges[np.arange(len(points)), own] = 0
    return edges


def reach(cosine: float, size: int, recall: float) -> float:
    """Squared border distance beyond which a near duplicate is found with less than the missing recall.

    Duplicates lie within sqrt(2 - 2 cosine). Spread over all directions, their offset crosses two
    borders at squared distance d with probability exp(-d size / (2 (2 - 2 cosine))) at most; none
    crosses borders farther than the whole offset.
    """
    furthest = 2 - 2 * cosine
    return min(furthest, -2 * math.log(1 - recall) * furthest / size) + 1e-12


def measured_reach(units: np.ndarray, books: list[np.ndarray], cosine: float, recall: float) -> float:
    """Squared border distance within which ``recall`` of the sample's linked vectors meet all they link with."""
    half = books[0].shape[1]
    edges = [edge_distances(units[:, :half], books[0]) ** 2, edge_distances(units[:, half:], books[1]) ** 2]
    homes, needed = [side.argmin(axis=1) for side in edges], []
    for start in range(0, len(units), 256):
        one, other = np.nonzero(units[start:start + 256] @ units.T >= cosine)
        one += start
        one, other = one[one != other], other[one != other]
        there, back = (sum(side[a, home[b]] for side, home in zip(edges, homes, strict=True)) for a, b in ((one, other), (other, one)))
        furthest = np.full(len(units), -1.0)
        np.maximum.at(furthest, one, np.minimum(there, back))
        needed.append(furthest[furthest >= 0])
    needed = np.concatenate(needed) if needed else np.zeros(0)
    return float(np.quantile(needed, recall, method="higher")) + 1e-12 if len(needed) else 0.0


def nearest_cells(first: np.ndarray, second: np.ndarray, furthest: float) -> Iterator[int]:
    """Cells of the product grid up to a summed distance of ``furthest``, nearest first.

    The distances to the codewords of each half are put in order. From each cell the next one of the
    second half is reached, and from those at its start also the next of the first half, so that
    only visited cells and their neighbours are looked at.
    """
    rows, columns = np.flatnonzero(first <= furthest), np.flatnonzero(second <= furthest)
    rows, columns = rows[np.argsort(first[rows])], columns[np.argsort(second[columns])]
    ahead = [(first[rows[0]] + second[columns[0]], 0, 0)]
    while ahead and ahead[0][0] <= furthest:
        _, i, j = heappop(ahead)
        yield int(rows[i] * len(second) + columns[j])
        if j + 1 < len(columns):
            heappush(ahead, (first[rows[i]] + second[columns[j + 1]], i, j + 1))
        if j == 0 and i + 1 < len(rows):
            heappush(ahead, (first[rows[i + 1]] + second[columns[0]], i + 1, 0))


def compare(part: pd.DataFrame, cosine: float) -> pd.DataFrame:
    """Links within one meeting of vectors: per vec_id the links counted here and the smallest vec_id it connects to.

    Two vectors that visit each other's cells meet twice; the smaller cell counts their link.
    """
    units = stacked(part["vector"])
    units /= np.linalg.norm(units, axis=1)[:, None]
    keys, home, side = part["vec_id"].to_numpy(), part["home"].to_numpy(), part["side"].to_numpy()
    cell = part["cell"].iloc[0]
    here = home == cell
    linked = units @ units.T >= cosine
    linked &= (here[:, None] | here[None, :]) & (keys[:, None] != keys[None, :])
    if part["first"].iloc[0] != part["second"].iloc[0]:
        linked &= side[:, None] != side[None, :]
    homes, at = np.unique(home, return_inverse=True)
    visits = part["visits"].to_numpy()
    row, visited = np.repeat(np.arange(len(part)), [len(v) for v in visits]), np.concatenate(visits)
    found = np.minimum(np.searchsorted(homes, visited), len(homes) - 1)
    known = homes[found] == visited
    goes = np.zeros((len(part), len(homes)), bool)
    goes[row[known], found[known]] = True
    # For a link between a vector at home here and a visitor: does the former visit the latter's home too?
    again = goes[:, at] & here[:, None] & ~here[None, :] & (home[None, :] < cell)
    counts = (linked & ~again & ~again.T) @ part["copies"].to_numpy()

    root, left = keys.copy(), np.ones(len(part), bool)
    for start in np.argsort(keys, kind="stable"):
        front = np.array([start]) if left[start] else np.zeros(0, int)
        left[start] = False
        while len(front):
            root[front] = keys[start]
            front = np.flatnonzero(linked[front].any(axis=0) & left)
            left[front] = False
    some = linked.any(axis=1)
    return pd.DataFrame({"vec_id": keys[some], "links": counts[some], "root": root[some]})


def deduplicate_vectors(rows: DataFrame, cosine: float = COSINE, recall: float = RECALL) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``cosine``.

    ``rows`` has vec_id, embedding and label. Returns vec_id, n_links (other vectors linked directly),
    component_id (smallest vec_id reachable, itself included) and kept (whether it is that one). Vectors
    that are null, zero or hold null or non-finite components, and those without a label or an id, link
    with nothing and are kept. Vectors of different lengths don't link. Rows that share an id count as
    one, with the smallest of their labels and vectors, and each get its result. Other columns are left out.
    """
    checkpoint_dir(rows.sparkSession)
    members = one_row_per_id(rows.filter(usable("embedding") & F.col("label").isNotNull()), "label", "embedding").checkpoint()
    valid = members.groupBy("label", "embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")).checkpoint()
    points = sample_vectors(valid, "vec_id", "embedding")
    size = points.shape[1]
    if not size:
        return _with_groups(rows, members, valid, None)
    points = points / np.linalg.norm(points, axis=1)[:, None]
    codewords = max(LEAST_CODEWORDS, math.ceil(math.sqrt(valid.count() / ROWS_PER_CODEWORD_PAIR)))
    half = size // 2
    books = [learn_codebook(points[:, :half], codewords), learn_codebook(points[:, half:], codewords)]
    border = min(2 - 2 * cosine + 1e-12, max(reach(cosine, size, recall), measured_reach(points, books, cosine, recall)))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            visits, homes = [[0]] * len(batch), np.zeros(len(batch), int)
            fits = np.flatnonzero(batch["embedding"].map(len) == size)  # other lengths share cell 0
            if len(fits):
                units = stacked(batch["embedding"].iloc[fits])
                units /= np.linalg.norm(units, axis=1)[:, None]
                first, second = edge_distances(units[:, :half], books[0]), edge_distances(units[:, half:], books[1])
                homes[fits] = first.argmin(axis=1) * second.shape[1] + second.argmin(axis=1)
                for at, one, other in zip(fits, first ** 2, second ** 2, strict=True):
                    visits[at] = [*nearest_cells(one, other, border)]
            yield pd.DataFrame({"vec_id": batch["vec_id"], "label": batch["label"], "copies": batch["copies"], "vector": batch["embedding"],
                                "home": homes, "visits": visits})

    label = rows.schema["label"].dataType.simpleString()
    placed = valid.select("vec_id", "label", "copies", "embedding").mapInPandas(
        place, f"vec_id bigint, label {label}, copies bigint, vector array<double>, home int, visits array<int>").checkpoint()
    met = placed.select("*", F.size("vector").alias("length"), F.explode("visits").alias("cell"))
    # A cell with many vectors is cut into parts, and every two parts meet in a task of their own.
    sizes = met.groupBy("label", "length", "cell").agg(F.ceil(F.count("*") / PART_ROWS).cast("int").alias("parts"))
    sided = met.join(sizes, ["label", "length", "cell"]).withColumn(
        "side", F.pmod(F.xxhash64("vec_id"), F.col("parts")).cast("int"))
    paired = sided.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).withColumns({
        "first": F.least("side", "other"), "second": F.greatest("side", "other")})
    links = paired.select("vec_id", "copies", "label", "length", "cell", "first", "second", "side", "home", "visits", "vector").groupBy(
        "label", "length", "cell", "first", "second").applyInPandas(
            lambda part: compare(part, cosine), "vec_id bigint, links bigint, root bigint").checkpoint()
    return _with_groups(rows, members, valid, links)


def _with_groups(rows: DataFrame, members: DataFrame, valid: DataFrame, links: DataFrame | None) -> DataFrame:
    """The result of every row, from the links between different vectors."""
    alone = valid.select("label", "embedding", "vec_id", (F.col("copies") - 1).alias("equal"))
    if links is None:
        known = alone.select("label", "embedding", F.col("equal").alias("n_links"), F.col("vec_id").alias("component_id"))
    else:
        counts = links.groupBy("vec_id").agg(F.sum("links").alias("links"))
        groups = connected_components(links, "vec_id", "root").withColumnRenamed("node", "vec_id")
        known = alone.join(counts, "vec_id", "left").join(groups, "vec_id", "left").select(
            "label", "embedding", (F.col("equal") + F.coalesce("links", F.lit(0))).alias("n_links"),
            F.coalesce("component", "vec_id").alias("component_id"))
    found = rows.select("vec_id").join(members.join(known, ["label", "embedding"]).drop("label", "embedding"), "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
    return found.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def run_duplicate_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate groups among all embeddings of equal label."""
    return deduplicate_vectors(read_rows(spark, base, "embeddings", "vec_id", "embedding", "label"))
