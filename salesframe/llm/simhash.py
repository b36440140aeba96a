"""Near-duplicate documents by SimHash fingerprints a few bits apart.

A fingerprint is cut into segments, and the number of set bits in each places it on a grid.
Changing a bit moves it by one step along one axis, so the Manhattan distance on the grid is
never above the bit distance. Two fingerprints within two bits therefore share a grid cell
within one step of both. Each fingerprint visits those cells, and only those that meet
company there are compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesframe.llm.components import connected_components
from salesframe.llm.tables import read_rows
from salesframe.session import checkpoint_dir

SHINGLE_WORDS = 3
HASH_SEED = 42
SEGMENT_BITS = 4


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """Signed 64-bit SimHash of a text's word shingles; 0 without words.

    Words are parted by ASCII white space and A-Z are lower-cased. A bit is set where more than half
    of the shingles' XXH64 hashes have it set. A text shorter than a shingle is one shingle.
    """
    import xxhash

    parts = (text or "").encode().lower().split()
    if not parts:
        return 0
    shingles = map(b" ".join, zip(*[parts[i:] for i in range(words)])) if len(parts) >= words else [b" ".join(parts)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 255):  # sums of 255 bits fit a byte
        bits = np.unpackbits(hashes[start:start + 255].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += np.add.reduce(bits, axis=0, dtype=np.uint8)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view(np.int64)[0])


def add_fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and fingerprint (bigint) of every document; a null text has fingerprint 0."""
    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "fingerprint": [fingerprint(t, words) for t in batch["text"]]})

    return docs.select("doc_id", "text").mapInPandas(
        hashed, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, fingerprint bigint")


def grid_cell(print_: Column) -> Column:
    """A fingerprint's place on the grid: one bigint with four bits for each of the sixteen segments' counts."""
    cell = F.lit(0).cast("bigint")
    for i in range(16):
        count = F.bit_count(print_.bitwiseAND(F.lit(_signed(15 << SEGMENT_BITS * i)))).cast("bigint")
        cell = cell.bitwiseOR(F.shiftleft(count, SEGMENT_BITS * i))
    return cell


def grid_neighbour(cell: Column, step: Column) -> Column:
    """The cell that a ``step`` leads to: 0 stays, odd steps go up and even ones down along an axis each.

    Null where no fingerprint can be, below 0 or above 4 bits of a segment.
    """
    place = (F.floor((step - 1) / 2) * SEGMENT_BITS).cast("int")
    unit = F.call_function("shiftleft", F.lit(1).cast("bigint"), place)
    count = F.call_function("shiftrightunsigned", cell, place).bitwiseAND(F.lit(15))
    return F.when(step == 0, cell).when((step % 2 == 1) & (count < SEGMENT_BITS), cell + unit).when(
        (step % 2 == 0) & (count > 0), cell - unit)


def step_patterns(print_: Column, step: Column) -> Column:
    """The patterns within one bit of a fingerprint that lie in the cell its ``step`` leads to.

    A step up sets one of the segment's clear bits, a step down clears one of its set bits.
    """
    flips = []
    for bit in range(SEGMENT_BITS):
        place = F.floor((step - 1) / 2).cast("int") * SEGMENT_BITS + bit
        mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), place)
        clear = print_.bitwiseAND(mask) == 0
        flips.append(F.when(clear == (step % 2 == 1), print_.bitwiseXOR(mask)))
    return F.when(step == 0, F.array(print_)).otherwise(F.array_compact(F.array(*flips)))


def _signed(bits: int) -> int:
    """The 64-bit pattern as a signed integer."""
    bits &= (1 << 64) - 1
    return bits - (1 << 64) if bits >> 63 else bits


def link_fingerprints(prints: DataFrame, most_bits: int = 2) -> DataFrame:
    """Links (``low``, ``high``) that connect distinct fingerprints at most ``most_bits`` (0 to 2) bits apart.

    Fingerprints that meet others in a grid cell are verified exactly: two are within two bits if
    and only if some pattern is within one bit of both. At most 65 fingerprints are within one
    bit of a pattern, so these groups stay small however many copies there are, and linking
    each to the group's smallest connects all of them without listing their pairs.
    """
    if not 0 <= most_bits <= 2:
        raise ValueError("fingerprints can be linked at 0, 1 or 2 bits")
    if most_bits == 0:
        return prints.select(F.col("fingerprint").alias("low"), F.col("fingerprint").alias("high")).limit(0)
    tasks = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = prints.select("fingerprint").repartition(tasks, "fingerprint")  # each row becomes 33
    steps = dealt.select("fingerprint", grid_cell(F.col("fingerprint")).alias("own"), F.explode(
        F.sequence(F.lit(0), F.lit(2 * 64 // SEGMENT_BITS))).alias("step"))
    cells = steps.select("fingerprint", "step", grid_neighbour(F.col("own"), F.col("step")).alias("cell")).filter("cell is not null")
    busy = cells.groupBy("cell").agg(F.min("fingerprint").alias("a"), F.max("fingerprint").alias("b")).filter("a != b")
    near = cells.join(busy.select("cell"), "cell", "left_semi")
    patterns = near.select("fingerprint", "step", F.explode(step_patterns(F.col("fingerprint"), F.col("step"))).alias("pattern"))
    if most_bits == 1:  # one of the two must be the pattern itself
        groups = patterns.groupBy("pattern").agg(F.collect_set("fingerprint").alias("group"), F.min("step").alias("least"))
        return groups.filter("least = 0 and size(group) > 1").select(
            F.col("pattern").alias("low"), F.explode("group").alias("high")).filter("low != high")
    groups = patterns.groupBy("pattern").agg(F.collect_set("fingerprint").alias("group")).filter("size(group) > 1")
    return groups.select(F.array_min("group").alias("low"), F.explode("group").alias("high")).filter("low != high")


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, most_bits: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns doc_id, fingerprint (16 hexadecimal digits) and component_id, the smallest doc_id of the
    group (a document without near duplicates is its own group). Texts without words share fingerprint 0
    and so one group. Rows with equal doc_ids keep a row each. Other columns are left out.
    """
    checkpoint_dir(docs.sparkSession)
    hashed = add_fingerprints(docs, words).checkpoint()
    prints = hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).checkpoint()
    linked = connected_components(link_fingerprints(prints, most_bits), "low", "high")
    placed = prints.join(linked, prints["fingerprint"] == linked["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    smallest = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = placed.join(smallest, "component").select("fingerprint", "component_id")
    return hashed.join(groups, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def run_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, two bits."""
    return near_duplicates(read_rows(spark, base, "documents", "doc_id", "text"))
