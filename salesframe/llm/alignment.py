"""Alignment of two tokenizers over the same texts.

Both tokenizers cut a text into tokens that cover its bytes. Where a token of each ends at the same
byte, the text is cut into a group of tokens that stand for each other, and the two tokens are
linked. One vector of positions walks through the tokens of all texts of a batch at once: each step
moves every text past the token that ends first and records those that end together.

Both tokenizers encode a text as if a space stood before it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesframe.llm.tables import read_rows
from salesframe.llm.word_codec import (WORD_START, DistinctWords, JsonCodec, PieceCodec, number_words, once_per_worker,
                                       open_codec, read_tokenizer, text_batches, tokenizer_path)
from salesframe.session import work_dir

#: Characters after which a text goes on as a further entry of the vector, so that a long text takes no more steps.
PART_CHARS = 1000

#: Characters of the texts that are aligned together; a longer text is aligned by itself.
BATCH_CHARS = 1 << 21

ALIGNED_SCHEMA = "a_ids array<int>, b_ids array<int>, a_sizes array<int>, b_sizes array<int>"
FIGURES_SCHEMA = "n_a bigint, n_b bigint, n_groups bigint, groups_sha256 string, links array<bigint>"


def byte_alphabet() -> dict[str, int]:
    """The character that byte-level vocabularies write for each byte: itself if printable, else one from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def token_bytes(codec: PieceCodec | JsonCodec) -> list[bytes]:
    """The bytes of a text that each id stands for."""
    if isinstance(codec, PieceCodec):
        return [bytes([int(p.piece[3:5], 16)]) if p.type == 6 else p.piece.replace("▁", " ").encode() for p in codec.spec.pieces]
    if not codec.byte_level:
        raise ValueError("only byte-level vocabularies keep a text's bytes")
    alphabet, size = byte_alphabet(), codec.library.get_vocab_size()
    tokens = (codec.library.id_to_token(i) or "" for i in range(size))
    return [bytes(map(alphabet.__getitem__, t)) if alphabet.keys() >= set(t) else t.encode() for t in tokens]


class SpacedEncoder:
    """Encodes texts behind a space, special strings as plain text, and knows the bytes of every id."""

    def __init__(self, name: str, content: bytes):
        self.codec = open_codec(name, content)
        self.surface = token_bytes(self.codec)
        self.lengths = np.array([len(s) for s in self.surface], np.int64)
        if isinstance(self.codec, JsonCodec):
            self.codec.library.encode_special_tokens = True

    def encode(self, numbered: tuple) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all numbered texts in sequence, where each text's begin, and the byte of its text where each token ends."""
        flat, first = DistinctWords(self.codec, numbered).all_ids()
        ends = np.cumsum(self.lengths[flat])
        return flat, first, ends - np.repeat(np.concatenate([[0], ends])[first[:-1]], np.diff(first))

    def keeps(self, text: str, ids: np.ndarray) -> bool:
        """Whether the ids stand for the bytes of the text behind a space."""
        return b"".join(map(self.surface.__getitem__, ids.tolist())) == b" " + text.encode()


def cut_long(text: str) -> list[str]:
    """The text in parts of ``PART_CHARS`` or more, cut at spaces that start a word; such a space is in neither part."""
    parts, start = [], 0
    while len(text) - start > PART_CHARS:
        space = WORD_START.search(text, start + PART_CHARS)
        if not space or space.end() == len(text):
            break
        parts.append(text[start:space.start()])
        start = space.end()
    return [*parts, text[start:]]


def link_tokens(ends_a: np.ndarray, first_a: np.ndarray, ends_b: np.ndarray, first_b: np.ndarray) -> np.ndarray:
    """For each token of A the token of B that ends at the same byte, or -1.

    ``ends_a`` and ``ends_b`` hold the byte of its text where each token ends, text after text;
    ``first_a`` and ``first_b`` hold where each text's tokens begin, and their number at the end. Both
    tokenizers cover the same bytes of each text, so both reach its end in the same step.
    """
    links = np.full(len(ends_a), -1, np.int64)
    at_a, at_b, stop = first_a[:-1].copy(), first_b[:-1].copy(), first_a[1:]
    going = at_a < stop
    while going.any():
        if not going.all():
            at_a, at_b, stop = at_a[going], at_b[going], stop[going]
        end_a, end_b = ends_a[at_a], ends_b[at_b]
        together = end_a == end_b
        links[at_a[together]] = at_b[together]
        at_a += end_a <= end_b
        at_b += end_b <= end_a
        going = at_a < stop
    return links


def align_texts(texts: list[str | None], a: SpacedEncoder, b: SpacedEncoder) -> list[pa.Array]:
    """The columns of ``ALIGNED_SCHEMA`` for a few texts."""
    by_word = a.codec.by_word and b.codec.by_word
    parts, owner = [], []
    for number, text in enumerate(texts):
        own = cut_long(text) if text and by_word else [text] if text else []
        parts += own
        owner += [number] * len(own)
    numbered = number_words(parts, by_word, spaced=True)
    (flat_a, first_a, ends_a), (flat_b, first_b, ends_b) = a.encode(numbered), b.encode(numbered)
    odd = {number for number, part, *at in zip(owner, parts, first_a, first_a[1:], first_b, first_b[1:], strict=False)
           if not (a.keeps(part, flat_a[at[0]:at[1]]) and b.keeps(part, flat_b[at[2]:at[3]]))}
    if odd:  # they are left out, and the others are encoded again
        return align_texts([None if number in odd else text for number, text in enumerate(texts)], a, b)
    links = link_tokens(ends_a, first_a, ends_b, first_b)
    last_a = np.flatnonzero(links >= 0)
    last_b = links[last_a]
    part_of = np.searchsorted(np.array(owner), np.arange(len(texts) + 1))  # each text's first part
    groups = np.searchsorted(last_a, first_a[part_of])

    def lists(offsets: np.ndarray, values: np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values, pa.int32()))

    return [lists(first_a[part_of], flat_a), lists(first_b[part_of], flat_b),
            lists(groups, np.diff(last_a, prepend=-1)), lists(groups, np.diff(last_b, prepend=-1))]


def _map_alignment(docs: DataFrame, a_file: str, b_file: str, columns: str, values) -> DataFrame:
    """``values(batch)`` as ``columns`` beside doc_id, from batches with the columns of ``ALIGNED_SCHEMA``."""
    (a_name, a_digest, a_content), (b_name, b_digest, b_content) = read_tokenizer(a_file), read_tokenizer(b_file)
    sent = docs.sparkSession.sparkContext.broadcast((a_content, b_content))  # two vocabulary files
    names = [column.split()[0] for column in ALIGNED_SCHEMA.split(", ")]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a = once_per_worker(("spaced", a_digest), lambda: SpacedEncoder(a_name, sent.value[0]))
        b = once_per_worker(("spaced", b_digest), lambda: SpacedEncoder(b_name, sent.value[1]))
        for batch in batches:
            texts = batch["text"].to_pylist()
            for part in text_batches(texts, BATCH_CHARS):
                made = values(pa.RecordBatch.from_arrays(align_texts(texts[part], a, b), names))
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(part.start, part.stop - part.start), *made.columns],
                                                 ["doc_id", *made.schema.names])

    return docs.select("doc_id", "text").mapInArrow(align, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {columns}")


def align_tokens(docs: DataFrame, a_file: str, b_file: str) -> DataFrame:
    """Both tokenizers' ids of each whole text, and the groups of tokens that cover the same bytes.

    Returns doc_id, a_ids, b_ids, a_sizes and b_sizes: the first group holds the first a_sizes[0] ids of
    A and b_sizes[0] ids of B, and so on; its last ids are linked. One row for each row of ``docs``, whatever
    its doc_id; other columns are left out. The arrays are empty for null and empty texts, and for those that a
    tokenizer doesn't keep byte by byte.
    """
    return _map_alignment(docs, a_file, b_file, ALIGNED_SCHEMA, lambda batch: batch)


@lru_cache(maxsize=8)
def written_ids(count: int) -> list[str]:
    """Every id in decimal followed by a comma, then all again with a bar, then with a semicolon."""
    return [f"{i}{mark}" for mark in ",|;" for i in range(count)]


def describe_groups(batch: pa.RecordBatch, digits: list[str]) -> Iterator[str]:
    """Each row's groups as text: ids of A, a bar, ids of B; groups are parted by semicolons. ``digits`` as ``written_ids`` gives them."""
    size = len(digits) // 3
    sizes_a, sizes_b = (batch[c].flatten().to_numpy().astype(np.int64) for c in ("a_sizes", "b_sizes"))
    after_a, after_b = np.cumsum(sizes_a), np.cumsum(sizes_b)
    words = np.empty(len(batch["a_ids"].flatten()) + len(batch["b_ids"].flatten()), np.int64)
    for ids, sizes, after, before, end in (("a_ids", sizes_a, after_a, after_b - sizes_b, 1), ("b_ids", sizes_b, after_b, after_a, 2)):
        own = batch[ids].flatten().to_numpy().astype(np.int64)
        own[after - 1] += end * size
        words[np.arange(len(own)) + np.repeat(before, sizes)] = own
    parts = list(map(digits.__getitem__, words.tolist()))
    at = np.cumsum([0, *(np.array(batch["a_ids"].value_lengths()) + np.array(batch["b_ids"].value_lengths()))]).tolist()
    for start, end in zip(at, at[1:]):
        yield "".join(parts[start:end])[:-1]


def group_figures(batch: pa.RecordBatch) -> pa.RecordBatch:
    """The columns of ``FIGURES_SCHEMA`` for aligned texts."""
    ids = [batch[c].flatten().to_numpy().astype(np.int64) for c in ("a_ids", "b_ids")]
    last = [own[np.cumsum(batch[c].flatten().to_numpy()) - 1] for own, c in zip(ids, ("a_sizes", "b_sizes"), strict=True)]
    highest = max((int(own.max()) + 1 for own in ids if len(own)), default=0)
    digits = written_ids(1 << highest.bit_length())
    digests = [hashlib.sha256(text.encode()).hexdigest() if text else "" for text in describe_groups(batch, digits)]
    counts = [pa.array(batch[c].value_lengths(), pa.int64()) for c in ("a_ids", "b_ids", "a_sizes")]
    links = pa.ListArray.from_arrays(batch["a_sizes"].offsets, pa.array((last[0] << 32) + last[1]))
    return pa.RecordBatch.from_arrays([*counts, pa.array(digests, pa.string()), links],
                                      ["n_a", "n_b", "n_groups", "groups_sha256", "links"])


def align_figures(docs: DataFrame, a_file: str, b_file: str) -> DataFrame:
    """The alignment of ``align_tokens`` in short, without the ids.

    Returns doc_id, n_a, n_b, n_groups, groups_sha256 (of the groups in decimal; empty text where there are none)
    and links: the linked ids of each group, A's in the upper 32 bits and B's in the lower.
    """
    return _map_alignment(docs, a_file, b_file, FIGURES_SCHEMA, group_figures)


def count_pairs(figures: DataFrame) -> DataFrame:
    """A dictionary from B's vocabulary to A's: a_id, b_id, links (how often they are linked) and best.

    ``best`` marks the ids of A that an id of B is linked to most often, ties included. The bytes of one linked
    token end those of the other, so there are at most as many pairs as the vocabularies' strings have endings,
    however large the corpus.
    """
    counted = figures.select(F.explode("links").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("links"))
    named = counted.select(F.shiftright("pair", 32).cast("int").alias("a_id"),
                           F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF)).cast("int").alias("b_id"), "links")
    return named.withColumn("best", F.col("links") == F.max("links").over(Window.partitionBy("b_id")))


def weigh_links(figures: DataFrame) -> DataFrame:
    """The figures of ``align_figures`` with what the whole corpus says of each text's links, in place of the links.

    n_links counts them, n_best those to an id of A that the id of B is linked to most often in all texts, and
    count_sum adds up how often each link's pair is linked in all texts. ``figures`` is read twice, so store it first.
    """
    counts = count_pairs(figures).toPandas()  # bounded by the vocabularies
    pairs = (counts["a_id"].to_numpy(np.int64) << 32) + counts["b_id"].to_numpy(np.int64)
    order = np.argsort(pairs)
    known = pairs[order], counts["best"].to_numpy(np.int64)[order], counts["links"].to_numpy(np.int64)[order]
    sent = figures.sparkSession.sparkContext.broadcast(known)
    kept = [c for c in figures.columns if c != "links"]

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch["links"].value_lengths()
            first = np.concatenate([[0], np.cumsum(lengths.to_numpy())])
            at = np.searchsorted(sent.value[0], batch["links"].flatten().to_numpy())
            sums = [np.diff(np.concatenate([[0], np.cumsum(values[at])])[first]) for values in sent.value[1:]]
            yield pa.RecordBatch.from_arrays([*[batch[c] for c in kept], lengths.cast(pa.int64()), *map(pa.array, sums)],
                                             [*kept, "n_links", "n_best", "count_sum"])

    types = ", ".join(f"{c} {figures.schema[c].dataType.simpleString()}" for c in kept)
    return figures.mapInArrow(weigh, f"{types}, n_links bigint, n_best bigint, count_sum bigint")


def run_token_alignment(spark: SparkSession, base: str) -> DataFrame:
    """Alignment of a byte-level and a piece vocabulary over all documents, stored in short and then weighed."""
    path = work_dir(spark, "token-alignment")
    docs = read_rows(spark, base, "documents", "doc_id", "text")
    align_figures(docs, tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model")).write.parquet(path)
    return weigh_links(spark.read.parquet(path)).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
