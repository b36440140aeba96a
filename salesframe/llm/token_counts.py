"""Exact token counts with a shortcut for words that are one token.

Before the scan, every vocabulary string that can stand as a word is encoded by itself. Those
that come out as a single token count 1 wherever they appear as a word; only other words go
through the tokenizer's merges, each once per worker.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesframe.llm.tables import read_rows
from salesframe.llm.word_codec import WordMemory, once_per_worker, open_codec, read_tokenizer, tokenizer_path

CONTEXT_TOKENS = 4096


def single_token_words(codec) -> dict[str, int]:
    """Words proven to be one token after a space, each with the count 1; bounded by the vocabulary."""
    if not codec.by_word:
        return {}
    return {word: 1 for word in codec.lone_words() if len(codec.encode_odd_word(word)) == 1}


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = CONTEXT_TOKENS) -> DataFrame:
    """Token count of each whole text, as the tokenizer's own library gives it.

    No begin, end or padding tokens are added and nothing is truncated. Returns doc_id, n_bytes
    (UTF-8), n_tokens and over_limit (more than ``limit`` tokens). A null text counts as empty.
    """
    name, digest, content = read_tokenizer(tokenizer_file)
    single = single_token_words(open_codec(name, content))
    sent = docs.sparkSession.sparkContext.broadcast((content, single))  # a vocabulary file: a few MB

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        memory = once_per_worker(("count", digest), lambda: WordMemory(
            open_codec(name, sent.value[0]), lambda words, ids: map(len, ids), known=sent.value[1]))
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_bytes": batch["n_bytes"],
                                "n_tokens": [sum(memory.values(text)) for text in batch["text"]]})

    content_of = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "n_bytes", F.octet_length("text").cast("bigint"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    counted = content_of.mapInPandas(count, f"doc_id {id_type}, n_bytes bigint, n_tokens bigint")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def run_token_counts(spark: SparkSession, base: str) -> DataFrame:
    """Tokens of every document, for budgets and for finding texts that exceed the context."""
    return count_tokens(read_rows(spark, base, "documents", "doc_id", "text"), tokenizer_path("piece_bpe_32k.model"))
