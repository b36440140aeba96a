"""Runs of repeated words against a search that compares all words at every distance."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest

from salesframe.llm import periodicity

SCHEMA = "doc_id long, text string, runs string, longest string"

#: Made-up texts: missing, empty, blank, one phrase over and over, phrases within phrases, and one long text.
TEXTS = [None, "", " \t ", "a", "a a a a a", "a a a a a a", "x a b a b a b a b a y", "a b a b a b a b a a a a a a", "é\x1cé " * 9,
         " ".join(["a b c a b c a b c a b c d"] * 5), "w " * 3000, " ".join(f"w{i % 700}" for i in range(4000)),
         " ".join(f"w{i}" for i in range(900)), "a b a b a b a b a b c c c c c c a b a b a b a b a b"]


def brute_force(text):
    """All runs (start, length, period), trying every period on every stretch, and the words that are left."""
    words = re.findall("[^\x20\x09-\x0D]+", text or "")
    codes = np.unique(words, return_inverse=True)[1] if words else np.zeros(0, int)
    runs = []
    for period in range(1, len(words) // 4 + 1):
        same = np.concatenate([[False], codes[:-period] == codes[period:], [False]]).astype(int)
        for start, end in zip(np.flatnonzero(np.diff(same) == 1), np.flatnonzero(np.diff(same) == -1)):
            inside = any(s <= start and end + period <= s + n for s, n, p in runs)
            if end - start + period >= max(6, 4 * period) and not inside:
                runs.append((int(start), int(end - start + period), period))
    dropped = {i for s, n, p in runs for i in range(s + p, s + n)}
    return sorted(runs), " ".join(w for i, w in enumerate(words) if i not in dropped)


def random_texts():
    """Made-up texts over few words, with stretches that repeat."""
    random = np.random.default_rng(5)
    for number in range(400):
        words = random.integers(0, 2 + number % 5, random.integers(0, 80)).tolist()
        for _ in range(number % 4):
            at, period = random.integers(0, len(words) + 1), random.integers(1, 30)
            words[at:at] = (random.integers(0, 4, period).tolist() * 9)[:random.integers(0, 9 * period + 1)]
        yield " ".join(map(str, words))


def test_runs_equal_brute_force():
    texts = [*TEXTS, *random_texts()]
    for text, runs, left in zip(texts, *periodicity.search_texts(texts), strict=True):
        assert (list(map(tuple, runs.tolist())), left) == brute_force(text)


def test_long_periods_are_found_with_shorter_blocks(monkeypatch):
    monkeypatch.setattr(periodicity, "LONGEST_BLOCK", 4)
    test_runs_equal_brute_force()


@pytest.mark.parametrize("away", [1, 3])
def test_transform_is_an_exact_correlation(away):
    random = np.random.default_rng(2)
    for length in (1, 2, 8, 64):
        values = random.integers(0, 3, (6 + away) * length).astype(float)
        found = set(zip(*map(np.ndarray.tolist, periodicity.repeated_blocks(values.copy(), length, away)), strict=True))
        assert found == {(b, d) for b in range(5) for d in range(length * away, length * (away + 1))
                         if (values[b * length:][:length] == values[b * length + d:][:length]).all()}


def test_transform_of_long_rows_is_exact():
    rows = np.random.default_rng(3).integers(0, periodicity.PRIME, (1, 1 << 15)).astype(float)
    back = periodicity.transform(periodicity.reduce(periodicity.transform(rows)))[:, -np.arange(1 << 15)]
    assert ((back - rows * (1 << 15)) % periodicity.PRIME == 0).all()


def test_rows_and_digests(spark):
    rows = spark.createDataFrame([(i, t, "", "") for i, t in enumerate(TEXTS)] + [(None, "b b b b b b", "", "")] * 2, SCHEMA)
    found = periodicity.digest_runs(periodicity.periodic_runs(rows)).collect()
    assert len(found) == len(TEXTS) + 2 and sum(r.doc_id is None for r in found) == 2
    for row in found:
        runs, left = brute_force("b b b b b b" if row.doc_id is None else TEXTS[row.doc_id])
        start, length, period = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=(None, None, None))
        assert tuple(row)[1:6] == (len(runs), start, length, period, 1000 * length // period if runs else None)
        assert row.runs_sha256 == hashlib.sha256("".join(f"{s},{n},{p}\n" for s, n, p in runs).encode()).hexdigest()
        assert row.collapsed_sha256 == hashlib.sha256(left.encode()).hexdigest()
    assert periodicity.periodic_runs(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("size", [6, 50_000])
def test_one_word_over_and_over_is_one_run(size):
    (runs,), (left,) = periodicity.search_texts(["word " * size])
    assert runs.tolist() == [[0, size, 1]] and left == "word"
