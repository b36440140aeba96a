"""A training corpus from raw documents: filter, de-duplicate, mix and encode.

Every stage takes (spark, docs, folder of the tables) and works on all documents that the stage
before kept. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesframe.llm.mixing import mix_sources
from salesframe.llm.pieces import encode_pieces
from salesframe.llm.simhash import near_duplicates
from salesframe.llm.tables import read_rows
from salesframe.llm.toxicity import learn_toxicity, toxicity_score
from salesframe.llm.word_codec import tokenizer_path
from salesframe.session import work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that score below 0.5; labels come from the tables, their texts from ``docs``."""
    model = learn_toxicity(docs, read_rows(spark, base, "labels", "doc_id", "toxic"))
    return docs.filter(toxicity_score("text", model) < 0.5)


def with_row_key(docs: DataFrame) -> DataFrame:
    """``docs`` with ``__row``, a 128-bit hash of all columns: only rows that are equal throughout share it.

    Ids may be missing or repeated. The key comes from a row's content, so it is the same each time a row is read.
    """
    cells = [cell for c in docs.columns for cell in (docs[c].isNull(), docs[c])]  # hashes skip nulls
    halves = [F.lpad(F.hex(F.xxhash64(F.lit(half), *cells)), 16, "0") for half in range(2)]
    return docs.withColumn("__row", F.concat(*halves))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each near-duplicate group: three-word shingles, two bits.

    It is the one with the smallest id; one without an id only where the whole group has none.
    """
    keyed = with_row_key(docs)
    groups = near_duplicates(keyed.select(F.col("__row").alias("doc_id"), "text"), words=3, most_bits=2)
    members = groups.select(F.col("doc_id").alias("__row"), "component_id").distinct()
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "__row")).alias("first")
    kept = members.join(keyed.select("__row", "doc_id").distinct(), "__row").groupBy("component_id").agg(first)
    return keyed.dropDuplicates(["__row"]).join(kept.select("first.__row"), "__row", "left_semi").drop("__row")


def mix_to_weights(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Each document as often as its source's share of the words calls for, up to three times."""
    keyed = with_row_key(docs)
    mixed = mix_sources(keyed.select(F.col("__row").alias("doc_id"), "text", "source")).filter("copies > 0")
    copies = mixed.select(F.col("doc_id").alias("__row"), F.explode(F.sequence(F.lit(1), "copies")).alias("__copy"))
    # Equal rows have a line of copies each, so their content is joined once.
    return keyed.dropDuplicates(["__row"]).join(copies, "__row").drop("__row", "__copy")


def encode_documents(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Ids of every document, with the byte of its text where each piece starts."""
    return encode_pieces(docs, tokenizer_path("piece_bpe_32k.model"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_each_group),
    ("source mix", mix_to_weights),
    ("sentencepiece", encode_documents),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """All stages over the documents table; each result is written to the shared work folder and read again."""
    docs, folder = read_rows(spark, base, "documents"), work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, base).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
