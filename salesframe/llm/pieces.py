"""SentencePiece encoding that keeps every piece's place in the original text.

Normalisation replaces the longest known prefix at each position through the model's compiled
character map and notes which original bytes each normalised byte came from. Pieces cover the
normalised text without gaps, so the notes project every piece back to original bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from salesframe.llm.tables import read_rows
from salesframe.llm.word_codec import DistinctWords, PieceCodec, number_words, once_per_worker, read_tokenizer, spread, text_batches, tokenizer_path

SPACE = "▁".encode()


class CharacterMap:
    """The model's compiled character map: a double-array trie over UTF-8 bytes and its replacements."""

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little") if compiled else 0
        self.units = np.frombuffer(compiled[4:4 + size], "<u4").tolist()
        self.replacements = compiled[4 + size:]

    def longest(self, text: bytes, at: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest mapped prefix of ``text`` from ``at``."""
        if not self.units:
            return None

        def child(node: int, unit: int) -> int:
            return node ^ ((unit >> 10) << ((unit & 512) >> 6))

        found, node = None, child(0, self.units[0])
        for end in range(at, len(text)):
            node ^= text[end]
            unit = self.units[node]
            if unit & 0x800000FF != text[end]:
                break
            node = child(node, unit)
            if unit & 256:
                start = self.units[node] & 0x7FFFFFFF
                found = end + 1 - at, self.replacements[start:self.replacements.index(b"\0", start)]
        return found


def normalise(text: str, rules, characters: CharacterMap) -> tuple[bytes, list[int]]:
    """Normalised UTF-8 text and, for each of its bytes and its end, the original byte offset."""
    raw = text.encode()
    out, origin, at = bytearray(), [], 0
    trimmed = rules.remove_extra_whitespaces
    if not characters.units and not trimmed and b" " not in raw:  # every byte stands for itself
        out, origin, at = bytearray(raw), [*range(len(raw))], len(raw)

    def put(piece: bytes, source: int) -> None:
        out.extend(piece)
        origin.extend([source] * len(piece))

    while at < len(raw):
        length, piece = characters.longest(raw, at) or (0, b"")
        if not length:
            first = raw[at]
            length = 1 if first < 128 else 2 if first < 224 else 3 if first < 240 else 4
            piece = raw[at:at + length]
        for byte in (piece.split(b" ") if rules.escape_whitespaces or trimmed else [piece])[:1]:
            put(byte, at)
        for rest in piece.split(b" ")[1:] if rules.escape_whitespaces or trimmed else []:
            space = SPACE if rules.escape_whitespaces else b" "
            if not (trimmed and (not out or out.endswith(space))):
                put(space, at)
            put(rest, at)
        at += length
    space = SPACE if rules.escape_whitespaces else b" "
    end = len(raw)
    while trimmed and out.endswith(space):
        end = origin[-len(space)]
        del out[-len(space):], origin[-len(space):]
    if rules.add_dummy_prefix and out:
        out[:0], origin[:0] = space, [-1] * len(space)  # the space before the text, if there is one
    return bytes(out), [*origin, end]


class PieceEncoder:
    """Encodes texts to ids and to the original bytes that each piece starts at."""

    def __init__(self, model: bytes):
        self.codec = PieceCodec(model)
        self.rules = self.codec.spec.normalizer_spec
        self.characters = CharacterMap(self.rules.precompiled_charsmap)
        self.surface = [1 if p.type == 6 else len(p.piece.encode()) for p in self.codec.spec.pieces]
        self.decimal = [str(i) for i in range(len(self.surface))]
        self.unknown = self.codec.library.unk_id()

    def place(self, word: str, ids: list[int]) -> tuple[list[int], int]:
        """The byte of the word where each piece starts (-1: the space before it), and where the last one ends."""
        lengths = [self.surface[i] for i in ids]
        if not word:
            return [-1] * len(ids), 0
        if self.unknown in ids:  # its surface is whatever the vocabulary lacks
            lengths = [len(p.encode()) for p in self.codec.library.encode(word, out_type=str)]
        normal, origin = normalise(word, self.rules, self.characters)
        if sum(lengths) != len(normal):
            raise ValueError("the pieces don't cover the normalised text")
        return [origin[at] for at in accumulate(lengths[:-1], initial=0)], origin[-1]

    def encode(self, texts: list[str | None]) -> tuple[DistinctWords, np.ndarray, np.ndarray]:
        """The texts' words, for each id of a different word the byte of the word where it starts, and the words' sizes in bytes."""
        found = DistinctWords(self.codec, number_words(texts, self.codec.by_word, spaced=False))
        ids, places, sizes = found.ids.tolist(), np.zeros(len(found.ids), np.int64), []
        for word, start, length in zip(found.words, found.first.tolist(), found.lengths.tolist(), strict=True):
            places[start:start + length], size = self.place(word, ids[start:start + length])
            sizes.append(size)
        return found, places, np.array(sizes, np.int64)

    def spans(self, texts: list[str | None]) -> dict[str, list[np.ndarray]]:
        """Ids of each text, and the original byte offset where each piece starts; a piece ends where the next starts.

        The space before a word belongs to the word's first piece.
        """
        found, places, sizes = self.encode(texts)
        ids, first = found.all_ids()
        lengths = sizes[found.numbers] + 1  # with the space behind the word
        ends = np.concatenate([[0], np.cumsum(lengths)])
        at = ends[:-1] - np.repeat(ends[found.borders[:-1]], np.diff(found.borders))
        starts = places[spread(found.numbers, found.first, found.lengths)] + np.repeat(at, found.lengths[found.numbers])
        return {"ids": np.split(ids, first[1:-1]), "starts": np.split(starts.clip(min=0), first[1:-1])}

    def digests(self, texts: list[str | None]) -> dict[str, list]:
        """Number of ids, SHA-256 of the ids and of the decoded text, and bytes covered by the pieces.

        Words decode to themselves whatever stands beside them, so the decoded text is the
        decoded words joined by the spaces that their first pieces hold.
        """
        found, _, sizes = self.encode(texts)
        ids = [found.ids[a:b].tolist() for a, b in zip(found.first.tolist(), (found.first + found.lengths).tolist(), strict=True)]
        written = [",".join(map(self.decimal.__getitem__, own)) for own in ids]
        decoded, borders, numbers = self.codec.library.decode(ids) if ids else [], found.borders.tolist(), found.numbers.tolist()

        def digests_of(joint: str, words: list[str]) -> list[str]:
            return [hashlib.sha256(joint.join(map(words.__getitem__, numbers[a:b])).encode()).hexdigest() for a, b in zip(borders, borders[1:])]

        spaces = np.maximum(np.diff(found.borders) - 1, 0)
        return {"n_tokens": np.diff(found.sums(found.lengths)), "ids_sha256": digests_of(",", written),
                "decoded_sha256": digests_of(" ", decoded), "covered_bytes": np.diff(found.sums(sizes)) + spaces}


def _map_texts(docs: DataFrame, model_file: str, columns: str, values) -> DataFrame:
    """``values(encoder, texts)`` of all texts as ``columns`` beside doc_id; a null text is empty."""
    _, digest, content = read_tokenizer(model_file)
    sent = docs.sparkSession.sparkContext.broadcast(content)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = once_per_worker(("pieces", digest), lambda: PieceEncoder(sent.value))
        for batch in batches:
            texts = batch["text"].tolist()
            for part in text_batches(texts):
                yield pd.DataFrame({"doc_id": batch["doc_id"].iloc[part].reset_index(drop=True), **values(encoder, texts[part])})

    return docs.select("doc_id", "text").mapInPandas(encode, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {columns}")


def encode_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """Ids of each whole text and the byte of the original text where each piece starts.

    Returns doc_id, ids and starts (arrays of equal length, empty for null and empty texts). Other
    columns are left out.
    """
    return _map_texts(docs, model_file, "ids array<int>, starts array<bigint>", PieceEncoder.spans)


def digest_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """Encode and decode each whole text; digests of both, to compare corpora without moving ids.

    Returns doc_id, n_tokens, ids_sha256 (ids in decimal, joined by commas), decoded_sha256 and
    covered_bytes (bytes of the original text that the pieces project to: all of them).
    """
    return _map_texts(docs, model_file, "n_tokens bigint, ids_sha256 string, decoded_sha256 string, covered_bytes bigint",
                      PieceEncoder.digests)


def run_piece_round_trip(spark: SparkSession, base: str) -> DataFrame:
    """Encoding and decoding of all documents with the 32,000-piece model."""
    return digest_pieces(read_rows(spark, base, "documents", "doc_id", "text"), tokenizer_path("piece_bpe_32k.model"))
