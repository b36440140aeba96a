"""Conversations as token sequences with a mask of the tokens to learn.

Roles and texts are encoded separately and joined by reserved ids that follow the tokenizer's own, so no
text can produce them. As text, a turn reads ``<turn>role<says>text</turn>``; where these control strings
occur in a role or text, a backslash breaks them, and backslashes are doubled, so the text can be restored.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesframe.llm.word_codec import JsonCodec, once_per_worker, open_codec, read_tokenizer

#: The reserved ids are the vocabulary's size plus the place in this list.
CONTROLS = ("<turn>", "<says>", "</turn>")

LEARNED_ROLE = "assistant"

#: Ids after which a conversation is continued in a further row, so that no row outgrows memory.
ROW_IDS = 1 << 20

NEEDS_ESCAPE = re.compile(r"\\|<(?=turn>|says>|/turn>)")
ESCAPED = re.compile(r"(\\?)\\")

FORMATTED_SCHEMA = "part int, ids array<int>, learned array<boolean>"


def escape(text: str) -> str:
    """The text with a backslash behind every backslash and behind every < that begins a control string."""
    return NEEDS_ESCAPE.sub(r"\g<0>\\", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1", text)


def open_plain(name: str, content: bytes) -> JsonCodec:
    """The tokenizer, reading special strings as plain text."""
    codec = open_codec(name, content)
    if not isinstance(codec, JsonCodec):
        raise ValueError("a tokenizer of the tokenizers library is needed, which encodes a text without a space before it")
    codec.library.encode_special_tokens = True
    return codec


def join_turns(turns: list[tuple[str, list[int], list[int]]], first_control: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids of several turns (role, role's ids, text's ids) and whether each is to be learned."""
    begin, says, end = ([first_control + i] for i in range(len(CONTROLS)))
    segments = [segment for _, role, text in turns for segment in (begin, role, says, text, end)]
    borders = np.cumsum([0, *map(len, segments)])
    learned = np.array([role == LEARNED_ROLE for role, _, _ in turns], int)
    steps = np.zeros(borders[-1] + 1, int)  # +1 where a learned text begins, -1 where it ends
    np.add.at(steps, borders[3:-1:5], learned)
    np.add.at(steps, borders[4::5], -learned)
    return np.fromiter(chain.from_iterable(segments), np.int32, borders[-1]), np.cumsum(steps[:-1]) > 0


def format_chats(turns: DataFrame, tokenizer_file: str, row_ids: int = ROW_IDS) -> DataFrame:
    """Token ids of whole conversations, from rows of conv_id, turn, role and text.

    Returns conv_id, part, ids and learned (true for the tokens of the assistant's texts). A conversation of more
    than ``row_ids`` ids goes on in the next row, with the next part, at the start of a turn. A null role or text is
    empty, null turns come first, and turns with equal numbers follow each other by role, then by their text's ids; repeated
    rows are repeated turns. Rows without a conv_id are one conversation. Other columns are left out.
    """
    name, digest, content = read_tokenizer(tokenizer_file)
    sent = turns.sparkSession.sparkContext.broadcast(content)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = once_per_worker(("chat", digest), lambda: open_plain(name, sent.value))
        for batch in batches:
            for column in ("role", "text"):
                batch[f"{column}_ids"] = codec.encode_starts([escape(text) for text in batch[column]])
            yield batch.drop(columns="text")

    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = once_per_worker(("chat", digest), lambda: open_plain(name, sent.value))
        first_control = codec.library.get_vocab_size()
        open_turns, size, part, current, rows = [], 0, 0, None, []
        for batch in batches:
            for key, role, role_ids, text_ids in zip(batch["conv_id"].astype(object), batch["role"], batch["role_ids"],
                                                     batch["text_ids"], strict=True):
                key = None if pd.isna(key) else key
                if open_turns and (key != current or size >= row_ids):
                    rows.append((current, part, *join_turns(open_turns, first_control)))
                    part, open_turns, size = part + 1 if key == current else 0, [], 0
                current = key
                open_turns.append((role, role_ids, text_ids))
                size += len(role_ids) + len(text_ids) + len(CONTROLS)
            if rows:
                yield pd.DataFrame(rows, columns=["conv_id", "part", "ids", "learned"])
                rows = []
        if open_turns:
            yield pd.DataFrame([(current, part, *join_turns(open_turns, first_control))], columns=["conv_id", "part", "ids", "learned"])

    id_type, turn_type = (turns.schema[c].dataType.simpleString() for c in ("conv_id", "turn"))
    filled = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    # Texts are encoded where they are read, so a conversation with very many turns only gathers their ids.
    encoded = filled.mapInPandas(encode, f"conv_id {id_type}, turn {turn_type}, role string, role_ids array<int>, text_ids array<int>")
    ordered = encoded.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text_ids")
    return ordered.mapInPandas(join, f"conv_id {id_type}, {FORMATTED_SCHEMA}")


class Reader:
    """Restores turns and learned texts from token ids."""

    def __init__(self, codec: JsonCodec):
        self.library = codec.library
        self.first_control = self.library.get_vocab_size()

    def texts(self, ids: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> list[str]:
        """The escaped texts of several stretches of ids."""
        return self.library.decode_batch([ids[a:b].tolist() for a, b in zip(starts, ends, strict=True)], skip_special_tokens=False)

    def turns(self, ids: np.ndarray) -> tuple[list[str], list[str]]:
        """Escaped roles and texts of the turns, found by their reserved ids."""
        controls = np.flatnonzero(ids >= self.first_control)
        found = controls.reshape(-1, len(CONTROLS))
        if not (ids[found] - self.first_control == np.arange(len(CONTROLS))).all():
            raise ValueError("the ids don't follow the template")
        return self.texts(ids, found[:, 0] + 1, found[:, 1]), self.texts(ids, found[:, 1] + 1, found[:, 2])

    def learned(self, ids: np.ndarray, learned: np.ndarray) -> list[str]:
        """Escaped text of each stretch of learned ids."""
        edges = np.flatnonzero(np.diff(learned.astype(int), prepend=0, append=0))
        return self.texts(ids, edges[::2], edges[1::2])


def digest_chats(formatted: DataFrame, tokenizer_file: str) -> DataFrame:
    """Figures read back from the result of ``format_chats``, which must be given as it was returned.

    Returns conv_id, n_turns, turns_sha256 (role, line break, text and line break of each turn), loss_chars and
    loss_sha256 (all learned texts in sequence, restored) and formatted_chars (of the conversation as text).
    """
    name, digest, content = read_tokenizer(tokenizer_file)
    sent = formatted.sparkSession.sparkContext.broadcast(content)
    columns = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reader = Reader(once_per_worker(("chat", digest), lambda: open_plain(name, sent.value)))
        totals, hashes, current = None, None, None

        def row() -> tuple:
            return current, totals[0], hashes[0].hexdigest(), totals[1], hashes[1].hexdigest(), totals[2]

        for batch in batches:
            rows = []
            for key, part, ids, learned in zip(batch["conv_id"].astype(object), batch["part"], batch["ids"], batch["learned"], strict=True):
                if part == 0:
                    if totals:
                        rows.append(row())
                    totals, hashes, current = [0, 0, 0], [hashlib.sha256(), hashlib.sha256()], None if pd.isna(key) else key
                roles, texts = reader.turns(ids)
                totals[0] += len(roles)
                totals[2] += sum(map(len, chain(roles, texts))) + len(roles) * len("".join(CONTROLS))
                hashes[0].update("".join(f"{unescape(r)}\n{unescape(t)}\n" for r, t in zip(roles, texts, strict=True)).encode())
                loss = "".join(map(unescape, reader.learned(ids, learned)))
                totals[1] += len(loss)
                hashes[1].update(loss.encode())
            yield pd.DataFrame(rows, columns=columns)
        if totals:
            yield pd.DataFrame([row()], columns=columns)

    id_type = formatted.schema["conv_id"].dataType.simpleString()
    return formatted.mapInPandas(read, f"conv_id {id_type}, n_turns bigint, turns_sha256 string, loss_chars bigint, "
                                       "loss_sha256 string, formatted_chars bigint")

