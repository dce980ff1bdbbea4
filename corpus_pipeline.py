"""From raw documents to packed training sequences, in five stages.

Each stage reads what the one before it kept, and its result is written
before the next begins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.llm.contamination import drop_leaks
from eventide.llm.credentials import redact_secrets
from eventide.llm.packing import byte_tokenizer_definition, pack_documents
from eventide.llm.similar_texts import drop_similar
from eventide.llm.tables import read, stored
from eventide.llm.toxicity import drop_toxic, learned_from


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that a model of the labelled ones finds toxic."""
    return drop_toxic(docs, learned_from(spark, sf_dir))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group whose five-word shingles agree in 80 % or more."""
    return drop_similar(docs, words=5, percent=80)


def reject_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold an item of the benchmark."""
    return drop_leaks(docs, read(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark; every document stays."""
    return redact_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the documents into token pieces and give each a place in a sequence of 2048."""
    return pack_documents(docs, byte_tokenizer_definition())


STAGES = [
    ("toxicity", reject_toxic),
    ("similar texts", keep_one_of_similar),
    ("benchmark leaks", reject_benchmark_leaks),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
