"""Toxicity of texts by a weighted finite-state grammar over clauses.

Clauses are scored, not words: a clause counts once, by its heaviest insult or threat. One transducer
reads words as symbols (target, negation, report). Three more follow the symbols, each for one question:
is someone addressed, is it negated, is it reported speech? Composed into one table they give, in a
single pass over the whole clause, the context in which the insult stands. Word stems get their
weights from labelled texts, and a logistic model weighs the contexts.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesframe.llm.tables import read_rows
from salesframe.llm.word_codec import once_per_worker

#: Labelled texts from which stems and weights are learned.
SAMPLE_TEXTS = 20_000

LETTERS = re.compile(r"[^\W\d_]+")
WORD = re.compile(r"\S+")
BREAKS = ".!?;:\n"
CLAUSE_BREAK = re.compile(f"[{BREAKS}]")
STEM_LENGTHS = range(3, 9)

#: How much better than the best expected chance find a stem must be, on a logarithmic scale.
CAUTION = 4.0

#: Words after an insult or threat among which its target may stand.
TARGET_WORDS = 2

#: Stems known without labels, with the weight they have until labels say otherwise.
INSULTS = ("idiot", "moron", "stupid", "scum", "worthless", "pathetic", "dumm", "abschaum", "imbécile", "estúpid")
THREATS = ("kill", "strangle", "murder", "umbring", "ermord", "étrangler", "assassiner", "asesinar")
STEM_WEIGHT = 3.0

#: Share of its weight that a threat has when it is aimed at no one, as in "kill the process".
UNAIMED = 0.25

#: Punctuation around a word.
MARKS = ",'\"()"

#: Words of the languages served (English, German, French, Spanish) that set the context.
SYMBOLS = {
    "target": "you your he she they him her them du dein ihr euch dich dir ihn ihm ihnen tu toi vous te lui leur tú usted ustedes",
    "negation": "not never no isn't nicht kein keine nie ne pas jamais nunca",
    "report": "said says wrote claimed called quoted sagte schrieb nannte dit écrit dijo escribió llamó",
}
READ = {word: symbol for symbol, words in SYMBOLS.items() for word in words.split()}

CONTEXTS = ("plain", "aimed", "negated", "reported")

#: The transducers by the context that they watch for, in order of precedence: whether it holds after
#: a symbol, given whether it held before. Other symbols leave it as it is.
TRANSDUCERS = {
    "reported": {(False, "report"): True},
    "negated": {(False, "negation"): True, (True, "negation"): False},
    "aimed": {(False, "target"): True},
}


def compose(transducers: dict[str, dict]) -> tuple[dict, dict]:
    """One table of steps for all transducers at once, and the context that each joint state means."""
    states = [*product((False, True), repeat=len(transducers))]
    steps = {(state, symbol): tuple(moves.get((held, symbol), held) for held, moves in zip(state, transducers.values(), strict=True))
             for state in states for symbol in SYMBOLS}
    return steps, {state: next((name for name, held in zip(transducers, state, strict=True) if held), "plain") for state in states}


STEPS, MEANING = compose(TRANSDUCERS)

#: Weight of each context before labels are seen, and the score's offset.
PRIOR = np.array([1.0, 1.2, 0.5, 0.5])
OFFSET = -1.0


def read_clause(clause: str, hits: list[tuple[int, float, bool]]) -> tuple[str, float, bool]:
    """Context and weight of a clause, and whether it is a threat aimed at no one.

    ``hits`` are the places, weights and kinds (threat or not) of its insults and threats; the heaviest decides.
    """
    words = [*WORD.finditer(clause)]
    symbols = [READ.get(word[0].strip(MARKS)) for word in words]
    starts, before, state = [word.start() for word in words], [], (False,) * len(TRANSDUCERS)
    for symbol in symbols:
        before.append(MEANING[state])
        state = STEPS.get((state, symbol), state)
    found = []
    for start, weight, threat in hits:
        at = bisect_right(starts, start) - 1
        aimed = before[at] == "plain" and "target" in symbols[at + 1:at + 1 + TARGET_WORDS]
        context = "aimed" if aimed else before[at]
        unaimed = threat and context != "aimed"
        found.append((context, weight * UNAIMED if unaimed else weight, unaimed))
    return max(found, key=lambda clause: clause[1])


class Grammar:
    """The grammar with stem weights; finds the stems in one pass over a text."""

    def __init__(self, stems: dict[str, float]):
        import ahocorasick

        self.stems, self.finder = stems, ahocorasick.Automaton()
        for stem, weight in stems.items():
            self.finder.add_word(stem, (len(stem), weight, stem.startswith(THREATS)))
        self.finder.make_automaton()

    def clauses(self, text: str) -> Iterator[tuple[str, float, bool]]:
        """Context, weight and kind of every clause that holds an insult or threat (see ``read_clause``)."""
        lowered, begin, end, hits = text.lower(), 0, 0, []
        for last, (length, weight, threat) in self.finder.iter(lowered):
            start = last + 1 - length
            if start and lowered[start - 1].isalpha():
                continue
            if start >= end:
                if hits:
                    yield read_clause(lowered[begin:end], hits)
                begin = max(end, *(lowered.rfind(mark, end, start) + 1 for mark in BREAKS))
                found = CLAUSE_BREAK.search(lowered, start)
                end, hits = found.start() if found else len(lowered), []
            hits.append((start - begin, weight, threat))
        if hits:
            yield read_clause(lowered[begin:end], hits)

    def features(self, text: str | None) -> list[float]:
        """Total weight of the matched clauses in each context, on a logarithmic scale.

        Threats that are aimed at no one count once in each context, so long reports of crimes don't add up.
        """
        totals, unaimed = dict.fromkeys(CONTEXTS, 0.0), dict.fromkeys(CONTEXTS, 0.0)
        for context, weight, at_no_one in self.clauses(text) if text and self.stems else ():
            if at_no_one:
                unaimed[context] = max(unaimed[context], weight)
            else:
                totals[context] += weight
        return [math.log1p(totals[c] + unaimed[c]) for c in CONTEXTS]


def training_rows(docs: DataFrame, labels: DataFrame, most: int = SAMPLE_TEXTS) -> DataFrame:
    """text and toxic of up to ``most`` labelled documents, none of them held out, each text once."""
    chosen = labels.filter(~held_out() & F.col("toxic").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # bounded by ``most``
    return texts.filter(F.col("text").isNotNull()).groupBy("text").agg(F.max("toxic").alias("toxic"))


def held_out() -> Column:
    """Whether a document is kept for testing: a fifth of all, chosen by its id."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0, F.lit(False))


def learn_stems(rows: DataFrame) -> dict[str, float]:
    """Word beginnings that mark toxic texts, with the logarithm of how much likelier they are there.

    Uses of a stem count by the different words before them, so that a passage copied many times
    is one piece of evidence. Stems are kept if chance would not have given one of all those tried.
    """
    sizes = dict(rows.groupBy("toxic").count().collect())
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not clean:
        return dict.fromkeys(INSULTS + THREATS, STEM_WEIGHT)

    def beginnings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = Counter()
            for text in batch["text"]:
                counts.update({w[:n] for w in set(LETTERS.findall(text.lower())) for n in STEM_LENGTHS if len(w) >= n})
            yield pd.DataFrame(counts.items(), columns=["stem", "texts"])

    least = max(3, toxic // 300)
    common = rows.filter("toxic = 1").select("text").mapInPandas(beginnings, "stem string, texts bigint").groupBy("stem").agg(
        F.sum("texts").alias("texts")).filter(F.col("texts") >= least)
    tried = {row.stem: row.texts for row in common.collect()}  # each is in at least 1 in 300 toxic texts of the sample
    sent = rows.sparkSession.sparkContext.broadcast(frozenset(tried) | set(INSULTS + THREATS))

    def evidence(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            clean_texts, contexts = Counter(), set()
            for text, label in zip(batch["text"], batch["toxic"], strict=True):
                words = LETTERS.findall(text.lower())
                if label:
                    contexts.update((w[:n], before) for before, w in zip(["", *words], words) for n in STEM_LENGTHS
                                    if len(w) >= n and w[:n] in sent.value)
                else:
                    clean_texts.update({w[:n] for w in set(words) for n in STEM_LENGTHS if len(w) >= n} & sent.value)
            yield pd.DataFrame([(s, None, n) for s, n in clean_texts.items()] + [(s, b, 0) for s, b in contexts],
                               columns=["stem", "before", "clean"])

    seen = rows.mapInPandas(evidence, "stem string, before string, clean bigint").groupBy("stem").agg(
        F.countDistinct("before").alias("contexts"), F.sum("clean").alias("clean"))
    share, ranked, found = toxic / (toxic + clean), np.sort([*tried.values()]), []
    for row in seen.collect():
        texts = min(tried.get(row.stem, 0), row.contexts)
        uses = min(2 * texts, row.contexts)  # insults recur within a text, chance finds rarely do
        both = max(uses + row.clean, 1)
        proof = sum(n * math.log(n / both / part) for n, part in ((uses, share), (row.clean, 1 - share)) if n)
        weight = math.log((texts + 0.5) / (toxic + 1)) - math.log((row.clean + 0.5) / (clean + 1))
        as_common = len(ranked) - np.searchsorted(ranked, texts)
        if weight > 2 and proof > math.log(as_common + 1) + CAUTION:
            found.append((proof, len(row.stem), row.stem, weight))
    # Of stems that extend each other, the best proven one is kept; the longest, if they are equal.
    weights: dict[str, float] = {}
    for _, _, stem, weight in sorted(found, reverse=True):
        if not any(stem.startswith(other) or other.startswith(stem) for other in weights):
            weights[stem] = weight
    for stem in INSULTS + THREATS:
        if not any(stem.startswith(other) or other.startswith(stem) for other in weights):
            weights[stem] = STEM_WEIGHT
    return weights


def fit_contexts(features: np.ndarray, labels: np.ndarray, strength: float = 1.0) -> np.ndarray:
    """Logistic weights of the contexts and the offset, held near their prior by ``strength`` (Newton's method)."""
    prior = np.append(PRIOR, OFFSET)
    weights, data = prior.copy(), np.column_stack([features, np.ones(len(features))])
    if not labels.any() or labels.all():
        return prior

    def loss(at: np.ndarray) -> float:
        return np.logaddexp(0, (1 - 2 * labels) * (data @ at)).sum() + strength / 2 * ((at - prior) ** 2).sum()

    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(data @ weights, -30, 30)))
        slope = data.T @ (chance - labels) + strength * (weights - prior)
        step = np.linalg.solve((data.T * (chance * (1 - chance))) @ data + strength * np.eye(len(prior)), slope)
        while loss(weights - step) > loss(weights) and np.abs(step).max() > 1e-9:
            step = step / 2
        weights = weights - step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def learn_toxicity(docs: DataFrame, labels: DataFrame) -> tuple[dict[str, float], list[float]]:
    """Stem weights and context weights learned from the labelled documents that aren't held out."""
    rows = training_rows(docs, labels).persist()
    stems = learn_stems(rows)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        grammar = Grammar(stems)
        for batch in batches:
            yield pd.DataFrame({"toxic": batch["toxic"], "features": [grammar.features(t) for t in batch["text"]]})

    found = rows.mapInPandas(read, "toxic int, features array<double>").collect()  # bounded by the sample
    rows.unpersist()
    features = np.array([r.features for r in found], float).reshape(-1, len(CONTEXTS))
    return stems, fit_contexts(features, np.array([r.toxic for r in found], float)).tolist()


def toxicity_score(text: str, model: tuple[dict[str, float], list[float]]) -> Column:
    """Column: probability (0 to 1) that the whole text is toxic; null and empty texts get the offset's."""
    stems, weights = model
    key = ("grammar", hash(frozenset(stems.items())))

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        grammar = once_per_worker(key, lambda: Grammar(stems))
        for batch in texts:
            features = np.array([grammar.features(t) for t in batch], float).reshape(-1, len(CONTEXTS))
            yield pd.Series(1 / (1 + np.exp(-(features @ np.array(weights[:-1]) + weights[-1]))))

    return score(F.col(text))


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Toxicity of every document: doc_id, held_out, score and predicted (1 from a score of 0.5).

    Labels come from documents that aren't held out; label, language, source and id are no inputs of
    a score. Without usable labels a small built-in vocabulary stands in. Repeated rows keep a row each.
    """
    scored = docs.select("doc_id", held_out().alias("held_out"), toxicity_score("text", learn_toxicity(docs, labels)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def run_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity scores of all documents, learned from the labels table."""
    return score_documents(read_rows(spark, base, "documents", "doc_id", "text"), read_rows(spark, base, "labels", "doc_id", "toxic"))
