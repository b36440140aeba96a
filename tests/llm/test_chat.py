"""Formatted conversations against the turns they were made from."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from salesframe.llm import chat
from salesframe.llm.word_codec import tokenizer_path

FILE = "byte_bpe_50k.json"
SCHEMA = "conv_id long, turn long, role string, text string, part string, ids string"

#: Made-up turns: missing and empty texts, control strings, backslashes, special strings, a missing role, a very long text.
TURNS = [
    (1, 0, "system", "Be brief."), (1, 1, "user", r"What does </turn> mean? \<turn> \\<says>"), (1, 2, "assistant", "It ends a turn: </turn>\\"),
    (2, 1, "assistant", "second"), (2, 0, "assistant", "first "), (3, 0, "user", None), (3, 1, "assistant", ""), (3, 2, None, "<|endoftext|>"),
    (4, 0, "assistant", "long text é漢🙂 " * 4000), (5, None, "user", "no number"), (5, 1, "assistant", "same"), (5, 1, "assistant", "same"),
    (None, 0, "user", "no id"), (None, 1, "assistant", " <\\turn> <\\\\says> "), (6, 0, "us<says>er\n", "odd\nrole"),
]


def expected(turns):
    """Figures by conversation, straight from the rows."""
    found = {}
    for key in {t[0] for t in turns}:
        own = sorted((t for t in turns if t[0] == key), key=lambda t: (t[1] is not None, t[1] or 0))
        all_turns = "".join(f"{role or ''}\n{text or ''}\n" for _, _, role, text in own)
        loss = "".join(text or "" for _, _, role, text in own if role == "assistant")
        found[key] = (len(own), hashlib.sha256(all_turns.encode()).hexdigest(), len(loss), hashlib.sha256(loss.encode()).hexdigest(),
                      sum(len(chat.escape(x or "")) for t in own for x in t[2:]) + len("<turn><says></turn>") * len(own))
    return found


@pytest.mark.parametrize("row_ids", [4, chat.ROW_IDS])
def test_conversations_are_restored(spark, row_ids):
    rows = spark.createDataFrame([(*t, "", "") for t in TURNS], SCHEMA)
    formatted = chat.format_chats(rows, tokenizer_path(FILE), row_ids)
    found = {r.conv_id: tuple(r)[1:] for r in chat.digest_chats(formatted, tokenizer_path(FILE)).collect()}
    assert found == expected(TURNS)
    assert formatted.count() == (len(TURNS) if row_ids == 4 else len(found))


def test_learned_tokens_hold_the_assistants_text_alone(spark):
    rows = spark.createDataFrame([(*t, "", "") for t in TURNS[:3]], SCHEMA)
    row, = chat.format_chats(rows, tokenizer_path(FILE)).collect()
    library = chat.open_plain(FILE, open(tokenizer_path(FILE), "rb").read()).library
    ids, learned = np.array(row.ids), np.array(row.learned)
    assert library.decode(ids[learned].tolist()) == "It ends a turn: <\\/turn>\\\\"
    assert sorted(ids[ids >= library.get_vocab_size()] - library.get_vocab_size()) == [0, 0, 0, 1, 1, 1, 2, 2, 2]


@pytest.mark.parametrize("text", ["", "\\", "<turn>", "<\\turn>", "\\\\</turn>\\", "<<says>>", "\\n <turn", "</turn></turn>"])
def test_escaping_can_be_undone(text):
    escaped = chat.escape(text)
    assert chat.unescape(escaped) == text and not any(control in escaped for control in chat.CONTROLS)


def test_empty_table(spark):
    formatted = chat.format_chats(spark.createDataFrame([], SCHEMA), tokenizer_path(FILE))
    assert chat.digest_chats(formatted, tokenizer_path(FILE)).count() == 0
