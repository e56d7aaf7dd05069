"""The training-corpus pipeline: from raw documents to packed token sequences.

Each stage takes the session, the documents that the stage before it kept and the
folder of tables, and works on all of these documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellpulse.llm import languages, mixing, near_copies, packing, toxicity
from cellpulse.llm.staging import stage, table, tokenizer_file


def identify_language(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the documents whose language can be told; ``lang`` becomes the language found."""
    return languages.keep_identified(docs)


def remove_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop the documents whose toxicity reaches the threshold of their language."""
    return toxicity.keep_clean(docs, table(spark, source_dir, "labels"))


def remove_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    groups = near_copies.near_copies(docs)
    return docs.join(groups.filter(~F.col("kept")).select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Repeat or drop documents so that the sources reach their target weights."""
    return mixing.take(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Cut the tokens of all documents into sequences of one length."""
    return packing.pack(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("language identification", identify_language),
    ("toxicity", remove_toxic),
    ("near duplicates", remove_near_copies),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the ``documents`` table, each result written before the next stage reads it."""
    docs = table(spark, source_dir, "documents")
    for name, step in STAGES:
        docs = stage(step(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
