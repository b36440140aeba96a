"""Runs of repeated words: stretches of a text in which a phrase follows itself over and over.

For periods from L up to 2L words, the text is cut into blocks of L words. A run of that period
holds whole blocks that occur again one period later, so each block is compared with every place in
the two blocks behind it at once: the sum of squared differences is a convolution, computed exactly by
a number-theoretic transform, and is zero where all words agree. The distances found seed an extension
word by word. L doubles until no text of the batch is long enough.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A run holds its phrase this often, and this many words, at least.
LEAST_REPEATS = 4
LEAST_WORDS = 6

#: Words of the texts that are searched together; a longer text is searched by itself.
BATCH_WORDS = 1 << 17

#: Words whose blocks are transformed at a time.
STEP_WORDS = 1 << 14

#: A prime that allows transforms of up to 2**21 numbers, and one of its primitive roots. Products of two
#: residues are exact in double precision, whose arithmetic is several times faster than integer division.
PRIME = 23_068_673
ROOT = 3

#: Longest block; longer periods are searched with blocks of this length, further away.
LONGEST_BLOCK = 1 << 20

RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


@lru_cache(maxsize=64)
def root_powers(size: int) -> np.ndarray:
    """The first half of the powers of a root of unity of order ``size`` (a power of two)."""
    found, base = np.ones(1, np.int64), pow(ROOT, (PRIME - 1) // size, PRIME)
    while len(found) < size // 2:
        found = np.concatenate([found, found * pow(base, len(found), PRIME) % PRIME])
    return found.astype(float)


@lru_cache(maxsize=64)
def reversed_bits(size: int) -> np.ndarray:
    """The numbers below ``size`` (a power of two), each with its bits in reverse order."""
    order = np.zeros(1, np.int64)
    while len(order) < size:
        order = np.concatenate([2 * order, 2 * order + 1])
    return order


def reduce(numbers: np.ndarray) -> np.ndarray:
    """The whole ``numbers`` brought to 0 up to and including the prime, in place."""
    multiples = numbers * (1 / PRIME)
    np.floor(multiples, out=multiples)
    multiples *= PRIME
    numbers -= multiples
    return numbers


def transform(rows: np.ndarray) -> np.ndarray:
    """Number-theoretic transform of each row: whole numbers in doubles, correct modulo the prime.

    A step adds at most the prime to a number's size; 16 times the prime squared is still exact.
    """
    count, size = rows.shape
    rows = rows[:, reversed_bits(size)]
    half = 1
    while half < size:
        pairs = rows.reshape(count, -1, 2, half)
        low, high = pairs[:, :, 0], pairs[:, :, 1]
        turned = high.copy() if half == 1 else reduce(high * root_powers(2 * half))
        np.subtract(low, turned, out=high)
        low += turned
        half *= 2
        if half == 1 << 12:
            reduce(rows)
    return rows


def repeated_blocks(values: np.ndarray, length: int, away: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Blocks of ``length`` words that occur again ``away`` to ``away`` + 1 blocks later, and the distances in words.

    ``values`` are residues that stand for the words, ``away`` + 1 blocks longer than the blocks compared. Equal
    blocks are always found; different ones only with a chance of about 1 in 10 million.
    """
    blocks = values.reshape(-1, length)
    count = len(blocks) - away - 1
    padded = np.zeros((len(blocks), 2 * length))
    padded[:, :length] = blocks
    spectrum = reduce(transform(padded))
    # Of the two blocks behind, the second is moved by half a row, which turns the sign of odd frequencies.
    behind = spectrum[away:away + count].copy()
    behind[:, ::2] += spectrum[away + 1:, ::2]
    behind[:, 1::2] -= spectrum[away + 1:, 1::2]
    products = transform(reduce(behind[:, -np.arange(2 * length) % (2 * length)] * spectrum[:count]))[:, :length]
    squares = np.concatenate([[0], np.cumsum(reduce(values * values))])
    start = np.arange(count)[:, None] * length
    later = start + length * away + np.arange(length)
    sums = squares[start + length] - squares[start] + squares[later + length] - squares[later]
    # The products are 2 * length times too large, and the sum of squared differences takes them twice.
    difference = reduce(sums) * length - reduce(products.copy())
    distance, block = np.nonzero((difference % PRIME == 0).T)
    return block, distance + length * away


class Found:
    """Runs of the periods searched so far, for telling whether a stretch lies inside one."""

    def __init__(self):
        self.runs = np.zeros((0, 3), np.int64)  # start, end, period
        self.reach = np.zeros(1, np.int64)

    def add(self, runs: np.ndarray) -> None:
        joined = np.concatenate([self.runs, runs])
        self.runs = joined[np.argsort(joined[:, 0], kind="stable")]
        self.reach = np.concatenate([[0], np.maximum.accumulate(self.runs[:, 1])])

    def hold(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return self.reach[np.searchsorted(self.runs[:, 0], start, "right")] >= end


def extend(words: np.ndarray, start: np.ndarray, end: np.ndarray, period: np.ndarray, margin: int) -> np.ndarray:
    """Runs (start, end, period) among the words from ``start`` to ``end`` and ``margin`` words on either side.

    Word by word, each is compared with the word one period later; the longest stretches of equal ones are kept.
    """
    start, end = np.maximum(start - margin, 0), np.minimum(end + margin, len(words) - period)
    sizes = end - start
    if not len(sizes):
        return np.zeros((0, 3), np.int64)
    first = np.cumsum(sizes) - sizes
    at = np.arange(sizes.sum()) + np.repeat(start - first, sizes)
    same = words[at] == words[at + np.repeat(period, sizes)]
    begins, stops = same.copy(), same.copy()
    begins[1:] &= ~same[:-1]
    begins[first] = same[first]
    stops[:-1] &= ~same[1:]
    stops[first + sizes - 1] = same[first + sizes - 1]
    begins, stops = np.flatnonzero(begins), np.flatnonzero(stops)
    own = period[np.searchsorted(first, begins, "right") - 1]
    runs = np.column_stack([at[begins], at[stops] + 1 + own, own])
    length = runs[:, 1] - runs[:, 0]
    return runs[length >= np.maximum(LEAST_WORDS, LEAST_REPEATS * own)]


def find_runs(words: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All runs (start, end, smallest period) of texts that follow each other in ``words``, longest text first.

    ``words`` numbers the words from 0 and ends each text with a number of its own; ``sizes`` counts that too.
    """
    found, ends, length, away = Found(), np.cumsum(sizes), 1, 1
    random = np.random.default_rng(7)
    residues = random.integers(0, PRIME, words.max(initial=0) + 1).astype(float)
    while len(long := np.flatnonzero(sizes > max(LEAST_WORDS, LEAST_REPEATS * length * away))):
        total = ends[long[-1]]
        blocks = -(-total // length)
        filler = random.integers(0, PRIME, (blocks + away + 1) * length - total).astype(float)
        values = np.concatenate([residues[words[:total]], filler])
        step, seeds = max(1, STEP_WORDS // length), []
        for block in range(0, blocks, step):
            part = values[block * length:(min(block + step, blocks) + away + 1) * length]
            at, distance = repeated_blocks(part, length, away)
            seeds.append((at + block, distance))
        block, period = (np.concatenate(x) for x in zip(*seeds, strict=True))
        order = np.lexsort((block, period))
        block, period = block[order], period[order]
        new = np.ones(len(block) + 1, bool)  # neighbouring blocks with the same distance belong together
        new[1:-1] = (np.diff(block) != 1) | (np.diff(period) != 0)
        first = np.flatnonzero(new)
        start, end, period = block[first[:-1]] * length, (block[first[1:] - 1] + 1) * length, period[first[:-1]]
        enough = end - start + 2 * length - 2 + period >= np.maximum(LEAST_WORDS, LEAST_REPEATS * period)
        # A stretch inside a run of a smaller period only repeats that one.
        kept = enough & ~found.hold(start, end + period)
        runs = extend(words[:total], start[kept], end[kept], period[kept], length)
        runs = np.unique(runs[~found.hold(runs[:, 0], runs[:, 1])], axis=0)
        found.add(runs)
        length, away = (2 * length, 1) if length < LONGEST_BLOCK else (length, away + 1)
    return found.runs


def search_texts(texts: list[str | None]) -> tuple[list[np.ndarray], list[str]]:
    """Runs of each text (start, length, period by start and period) and the text without the repetitions."""
    split = [(text or "").encode().split() for text in texts]  # bytes are split at ASCII white space only
    order = sorted(range(len(texts)), key=lambda i: -len(split[i]))
    numbers: dict[bytes, int] = {}
    coded = []
    for i in order:
        coded += [numbers.setdefault(word, len(numbers)) for word in split[i]]
        coded.append(-1)
    words = np.array(coded, np.int64)
    marks = np.flatnonzero(words < 0)
    words[marks] = len(numbers) + np.arange(len(marks))
    runs = find_runs(words, np.diff(marks, prepend=-1))
    dropped = np.zeros(len(words) + 1, np.int64)
    np.add.at(dropped, runs[:, 0] + runs[:, 2], 1)
    np.add.at(dropped, runs[:, 1], -1)
    stay = np.cumsum(dropped[:-1]) == 0
    found, shorter = [np.zeros((0, 3), np.int64)] * len(texts), [b" ".join(own).decode() for own in split]
    where = np.searchsorted(marks, runs[:, 0])
    for place in np.unique(where):
        own, start = runs[where == place], marks[place] - len(split[order[place]])
        own = np.column_stack([own[:, 0] - start, own[:, 1] - own[:, 0], own[:, 2]])
        found[order[place]] = own[np.lexsort((own[:, 2], own[:, 0]))]
        kept = np.flatnonzero(stay[start:marks[place]]).tolist()
        shorter[order[place]] = b" ".join(map(split[order[place]].__getitem__, kept)).decode()
    return found, shorter


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Runs of repeated words in each whole text, and the text with each run cut back to its first phrase.

    Words are parted by ASCII white space and numbered from 0. A run is a stretch of words whose smallest period
    is ``period``, that holds at least four periods and six words and goes no further on either side. Returns
    doc_id, runs (start, length, period; by start, then period) and collapsed (the words that are left, joined by one
    space). One row for each row of ``docs``, whatever its doc_id; other columns are left out. Null and empty texts
    have no runs.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].to_pylist()
            size = np.cumsum([len(text or "") // 6 for text in texts]) // BATCH_WORDS
            cuts = [0, *(np.flatnonzero(np.diff(size)) + 1), len(size)]
            for start, end in zip(cuts, cuts[1:]):
                runs, shorter = search_texts(texts[start:end])
                flat = np.concatenate([np.zeros((0, 3), np.int64), *runs])
                fields = pa.StructArray.from_arrays([pa.array(c) for c in flat.T.copy()], ["start", "length", "period"])
                lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, runs)]), pa.int32()), fields)
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(start, end - start), lists, pa.array(shorter, pa.string())],
                                                 ["doc_id", "runs", "collapsed"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(search, f"doc_id {id_type}, runs {RUNS}, collapsed string")


def longest_run(runs: Column) -> Column:
    """The run of greatest length; of equal ones the first to start, then the one of smallest period. Null without runs."""
    ranked = F.transform(runs, lambda r: F.struct((-r["length"]).alias("order"), r["start"], r["length"], r["period"]))
    return F.array_min(ranked)


def digest_runs(found: DataFrame) -> DataFrame:
    """Figures of ``periodic_runs``: doc_id, n_runs, the longest run, and digests of all runs and of the text that is left.

    start, length, period and exponent_milli (periods held, in thousandths) are null where there is no run.
    """
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", *[r[c].cast("string") for c in ("start", "length", "period")]), F.lit("\n")))
    longest = found.withColumn("longest", longest_run(F.col("runs")))
    return longest.select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), "longest.start", "longest.length", "longest.period",
        F.expr("1000 * longest.length div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
