"""Token ids in binary blocks with constant-time access by document key.

A file set is a folder of Parquet files whose rows are blocks. A block holds the ids of
neighbouring documents as one little-endian payload, and a minimal perfect hash index over
their keys: a key hashes to a bucket, the bucket's stored displacement leads to the key's own
slot, and the slot names the document's place in the payload. A stored fingerprint turns
away keys that the block doesn't hold. Spark's writer commits the blocks, so lost tasks leave
no partial files and any store that Spark can write to will do.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesframe.llm.tables import read_rows
from salesframe.llm.word_codec import DistinctWords, number_words, once_per_worker, open_codec, read_tokenizer, text_batches, tokenizer_path
from salesframe.session import work_dir

END_ID = 0

#: Ids after which a block is closed; a longer document makes a longer block.
BLOCK_IDS = 1 << 20

KEYS_PER_BUCKET = 4

#: Characters of the texts whose distinct words are encoded together. New words cost most, and larger batches have fewer.
BATCH_CHARS = 1 << 24

BLOCK_SCHEMA = ("range int, number int, ids_before bigint, first_key bigint, last_key bigint, n_ids bigint, width int, "
                "keys array<bigint>, offsets array<bigint>, displacements array<int>, fingerprints array<bigint>, "
                "places array<int>, payload binary")


def mixed(keys: np.ndarray, seed: np.ndarray | int) -> np.ndarray:
    """64-bit hashes of integer keys under a seed (the splitmix64 finaliser); products wrap around."""
    x = keys.astype(np.uint64) + (np.asarray(seed).astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def build_index(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Displacements per bucket and slot per key of a minimal perfect hash over distinct ``keys``.

    Large buckets go first and try displacements until all their keys land in free slots. A
    bucket with one key takes any free slot, written as a negative displacement.
    """
    n = len(keys)
    buckets = max(1, -(-n // KEYS_PER_BUCKET))
    home = (mixed(keys, 0) % np.uint64(buckets)).astype(np.int64)
    displacements, slots = np.zeros(buckets, np.int64), np.zeros(n, np.int64)
    free = np.ones(n, bool)
    order = np.argsort(home, kind="stable")
    sizes = np.bincount(home, minlength=buckets)
    ends = np.cumsum(sizes)
    by_size = np.argsort(-sizes, kind="stable")
    for bucket in by_size[:np.count_nonzero(sizes > 1)]:
        members, start = order[ends[bucket] - sizes[bucket]:ends[bucket]], 1
        while True:
            tried = np.arange(start, start + 64)
            landed = (mixed(keys[members][None, :], tried[:, None]) % np.uint64(n)).astype(np.int64)
            apart = np.sort(landed, axis=1)
            fits = free[landed].all(axis=1) & (apart[:, 1:] != apart[:, :-1]).all(axis=1)
            if fits.any():
                pick = int(fits.argmax())
                displacements[bucket], slots[members] = tried[pick], landed[pick]
                free[landed[pick]] = False
                break
            start += 64
    single = by_size[np.count_nonzero(sizes > 1):np.count_nonzero(sizes)]
    left = np.flatnonzero(free)
    displacements[single], slots[order[ends[single] - 1]] = -left - 1, left
    return displacements, slots


def find_places(keys: np.ndarray, displacements: np.ndarray, fingerprints: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Place of each key's first document in the block, -1 for keys that the block doesn't hold."""
    if not len(places):
        return np.full(len(keys), -1)
    moved = displacements[(mixed(keys, 0) % np.uint64(len(displacements))).astype(np.int64)]
    slots = np.where(moved < 0, -moved - 1, (mixed(keys, np.abs(moved)) % np.uint64(len(places))).astype(np.int64))
    known = fingerprints[slots] == (mixed(keys, -1) >> np.uint64(32)).astype(np.int64)
    return np.where(known, places[slots], -1)


def _block(where: tuple[int, int, int], keys: list, payloads: list[bytes], width: int) -> dict:
    named = pd.Series(keys, dtype="Int64")
    first = named.drop_duplicates().dropna()  # a repeated key's documents follow its first one
    distinct, at = first.to_numpy(np.int64), first.index.to_numpy()
    displacements, slots = build_index(distinct) if len(distinct) else (np.zeros(0, int), np.zeros(0, int))
    places, fingerprints = np.zeros(len(distinct), int), np.zeros(len(distinct), np.int64)
    places[slots], fingerprints[slots] = at, (mixed(distinct, -1) >> np.uint64(32)).astype(np.int64)
    offsets = np.cumsum([0, *[len(p) // width for p in payloads]])
    return {"range": where[0], "number": where[1], "ids_before": where[2],
            "first_key": int(distinct[0]) if len(distinct) else None, "last_key": int(distinct[-1]) if len(distinct) else None,
            "n_ids": int(offsets[-1]), "width": width, "keys": [None if k is pd.NA else int(k) for k in named],
            "offsets": offsets, "displacements": displacements, "fingerprints": fingerprints, "places": places,
            "payload": b"".join(payloads)}


def write_token_files(docs: DataFrame, tokenizer_file: str, path: str, end_id: int = END_ID,
                      block_ids: int = BLOCK_IDS) -> None:
    """Encode whole texts and write their ids, each document closed by ``end_id``, in ascending doc_id order.

    ``path`` must not exist yet. Ids take two bytes where the vocabulary allows, else four. A
    null text is empty and has only the end id. Null doc_ids come first and can be read in
    sequence, not by key. Rows with equal doc_ids stay beside each other.
    """
    name, digest, content = read_tokenizer(tokenizer_file)
    sent = docs.sparkSession.sparkContext.broadcast(content)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = once_per_worker(("codec", digest), lambda: open_codec(name, sent.value))
        size = codec.library.get_piece_size() if name.endswith(".model") else codec.library.get_vocab_size()
        kind = np.dtype("<u2" if max(size, end_id + 1) <= 1 << 16 else "<u4")
        keys, payloads, held, number, before, task = [], [], 0, 0, 0, TaskContext.get().partitionId()
        for batch in batches:
            texts, ids_of = batch["text"].tolist(), iter(batch["doc_id"].astype("Int64"))
            for part in text_batches(texts, BATCH_CHARS):
                flat, first = DistinctWords(codec, number_words(texts[part], codec.by_word, spaced=False)).all_ids()
                written = np.insert(flat.astype(kind), first[1:], end_id).tobytes()
                borders = ((first + np.arange(len(first))) * kind.itemsize).tolist()
                for start, end in zip(borders, borders[1:]):
                    keys.append(next(ids_of))
                    payloads.append(written[start:end])
                    held += (end - start) // kind.itemsize
                    if held >= block_ids:
                        yield pd.DataFrame([_block((task, number, before), keys, payloads, kind.itemsize)])
                        keys, payloads, held, number, before = [], [], 0, number + 1, before + held
        if keys:
            yield pd.DataFrame([_block((task, number, before), keys, payloads, kind.itemsize)])

    content_of = docs.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = content_of.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInPandas(encode, BLOCK_SCHEMA).write.option("compression", "zstd").parquet(path)


def _ids(block, first: int, last: int) -> np.ndarray:
    return np.frombuffer(block.payload, f"<u{block.width}", last - first, first * block.width).astype("<u4")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """All documents of a file set: doc_id, start (ids of all documents before it), n_tokens and ids_crc32.

    Every key is looked up through its block's index, so a damaged index fails here.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block in batch.itertuples():
                offsets = np.asarray(block.offsets)
                keys = pd.Series(list(block.keys), dtype="Int64")
                first = keys.drop_duplicates().dropna()
                found = find_places(first.to_numpy(np.int64), np.asarray(block.displacements),
                                    np.asarray(block.fingerprints), np.asarray(block.places))
                if not np.array_equal(found, first.index):
                    raise ValueError("a block's index doesn't lead to its documents")
                yield pd.DataFrame({
                    "doc_id": keys, "start": block.base + offsets[:-1], "n_tokens": np.diff(offsets),
                    "ids_crc32": [zlib.crc32(_ids(block, a, b).tobytes()) for a, b in zip(offsets, offsets[1:])]})

    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    totals = blocks.groupBy("range").agg(F.sum("n_ids").alias("in_range"))  # one row per written range
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("range", F.coalesce(F.sum("in_range").over(earlier), F.lit(0)).alias("range_base"))
    based = blocks.join(F.broadcast(bases), "range").withColumn("base", F.col("range_base") + F.col("ids_before"))
    return based.select("base", "width", "keys", "offsets", "displacements", "fingerprints", "places", "payload").mapInPandas(
        read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def fetch_documents(spark: SparkSession, path: str, keys: list[int]) -> DataFrame:
    """Ids of the documents named by a short list of ``keys``: doc_id and ids, one row per stored document.

    Only blocks whose key span holds a wanted key are read; unknown keys give no row.
    """
    wanted = sorted({int(k) for k in keys})

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block in batch.itertuples():
                asked = np.array([k for k in wanted if block.first_key <= k <= block.last_key], np.int64)
                at = find_places(asked, np.asarray(block.displacements), np.asarray(block.fingerprints), np.asarray(block.places))
                rows = []
                for key, place in zip(asked[at >= 0], at[at >= 0]):
                    while place < len(block.keys) and block.keys[place] == key:
                        rows.append((key, _ids(block, block.offsets[place], block.offsets[place + 1]).tolist()))
                        place += 1
                yield pd.DataFrame(rows, columns=["doc_id", "ids"])

    spans = [(F.col("first_key") <= k) & (F.col("last_key") >= k) for k in wanted] or [F.lit(False)]
    near = spans[0]
    for span in spans[1:]:
        near = near | span
    return spark.read.schema(BLOCK_SCHEMA).parquet(path).filter(near).mapInPandas(fetch, "doc_id bigint, ids array<bigint>")


def run_token_files(spark: SparkSession, base: str) -> DataFrame:
    """Write the token ids of all documents to a new folder and read them back."""
    path = work_dir(spark, "token-files") + "/blocks"
    write_token_files(read_rows(spark, base, "documents", "doc_id", "text"), tokenizer_path("byte_bpe_50k.json"), path)
    return read_token_files(spark, path)
