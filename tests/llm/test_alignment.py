"""Token alignment against plain Python over the libraries' own ids of whole texts."""

from __future__ import annotations

import hashlib
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import tokenizers

from salesframe.llm import alignment
from salesframe.llm.word_codec import tokenizer_path

A, B = "byte_bpe_50k.json", "piece_bpe_32k.model"
SCHEMA = "doc_id long, text string, a_ids string, links string"

#: Made-up texts: missing, empty, blank, repeated, special strings, unusual spaces, U+2581, a long text and one without spaces.
TEXTS = [None, "", " ", "  \t ", "Unaligned tokenizers disagree.", "Unaligned tokenizers disagree.", "<s> <|endoftext|></s> <0x41>",
         "a  b\n\n c  ", "é漢字🙂\x1c\x85 d\x00e", "piece ▁ mark", "counter revolution " * 3000, "unbroken" * 3000, "x " * 1500, "x"]


def expected(texts):
    """Rows as the digest gives them, from whole texts and sets of byte offsets."""
    library_a = tokenizers.Tokenizer.from_file(tokenizer_path(A))
    library_a.encode_special_tokens = True
    library_b = sentencepiece.SentencePieceProcessor(model_file=tokenizer_path(B))
    alphabet = alignment.byte_alphabet()
    found, pairs = [], Counter()
    for text in texts:
        ids = ([], [])
        if text:
            ids = library_a.encode(" " + text, add_special_tokens=False).ids, library_b.encode(text)
        surface = ([bytes(alphabet[c] for c in library_a.id_to_token(i)) for i in ids[0]],
                   [bytes([int(p[3:5], 16)]) if library_b.is_byte(i) else p.replace("▁", " ").encode()
                    for i in ids[1] for p in [library_b.id_to_piece(i)]])
        if not text or {b"".join(s) for s in surface} != {b" " + text.encode()}:
            found.append(([], [], []))
            continue
        ends = [np.cumsum([len(t) for t in s]).tolist() for s in surface]
        cuts = sorted(set(ends[0]) & set(ends[1]))
        places = [(ends[0].index(c), ends[1].index(c)) for c in cuts] if len(text) < 200 else \
            list(zip(np.searchsorted(ends[0], cuts).tolist(), np.searchsorted(ends[1], cuts).tolist()))
        groups, start = [], (0, 0)
        for a, b in places:
            groups.append(",".join(map(str, ids[0][start[0]:a + 1])) + "|" + ",".join(map(str, ids[1][start[1]:b + 1])))
            start = a + 1, b + 1
        links = [(ids[0][a], ids[1][b]) for a, b in places]
        pairs.update(links)
        found.append((ids, groups, links))
    highest = {}
    for (_, b), count in pairs.items():
        highest[b] = max(highest.get(b, 0), count)
    return [(i, len(ids[0]) if ids else 0, len(ids[1]) if ids else 0, len(groups), len(links),
             sum(pairs[p] == highest[p[1]] for p in links), sum(pairs[p] for p in links),
             hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
            for i, (ids, groups, links) in enumerate(found)]


def digests(rows):
    found = alignment.weigh_links(alignment.align_figures(rows, tokenizer_path(A), tokenizer_path(B)))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def test_groups_and_links_equal_plain_python(spark):
    rows = spark.createDataFrame([(i, t, "", "") for i, t in enumerate(TEXTS)], SCHEMA)
    assert sorted(map(tuple, digests(rows).collect())) == expected(TEXTS)


def test_documents_equal_plain_python(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/odd/documents.parquet")
    texts = [r.text for r in docs.select("text").collect()]
    found = Counter(tuple(r)[1:] for r in digests(docs).collect())
    assert found == Counter(r[1:] for r in expected(texts))


def test_empty_tables_and_missing_ids(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert digests(none).count() == 0
    rows = spark.createDataFrame([(None, "same text", "", ""), (None, "same text", "", ""), (None, None, "", "")], SCHEMA)
    assert sorted(r.n_groups for r in digests(rows).collect()) == [0, 2, 2]


def test_aligned_ids_are_the_libraries_own(spark):
    rows = spark.createDataFrame([(0, TEXTS[4], "", ""), (1, None, "", "")], SCHEMA)
    found = {r.doc_id: r for r in alignment.align_tokens(rows, tokenizer_path(A), tokenizer_path(B)).collect()}
    assert found[0].a_ids == tokenizers.Tokenizer.from_file(tokenizer_path(A)).encode(" " + TEXTS[4]).ids
    assert found[0].b_ids == sentencepiece.SentencePieceProcessor(model_file=tokenizer_path(B)).encode(TEXTS[4])
    assert len(found[0].a_sizes) == len(found[0].b_sizes) and sum(found[0].a_sizes) == len(found[0].a_ids)
    assert found[1].a_ids == found[1].b_sizes == []


def test_tokens_that_end_together_are_linked():
    ends_a, ends_b = np.array([1, 3, 4, 2]), np.array([2, 3, 4, 1, 2])  # two texts, of four bytes and of two
    links = alignment.link_tokens(ends_a, np.array([0, 3, 4]), ends_b, np.array([0, 3, 5]))
    assert links.tolist() == [-1, 1, 2, 4]


@pytest.mark.parametrize("text", ["a b " * 2000, "ab" * 4000, "a  b" * 2000 + " "])
def test_parts_of_a_long_text_join_at_single_spaces(text):
    parts = alignment.cut_long(text)
    assert " ".join(parts) == text and "" not in parts
