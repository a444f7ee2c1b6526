"""From raw documents to training sequences: filter, deduplicate, clean and pack.

Every stage takes (session, documents, folder of tables), works on all that its
predecessor kept and returns documents again, but for the last one, which
returns token pieces with their places in training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuepanel.llm.near_copies import without_copies
from valuepanel.llm.packing import pack_documents
from valuepanel.llm.quality import score_quality
from valuepanel.llm.queries import table, tokenizer_file
from valuepanel.llm.secrets import redact
from valuepanel.llm.storage import stored
from valuepanel.llm.toxicity import score_toxicity


def rows_aside(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text``, with the whole row in ``row``, so that no column can clash with a score."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with a toxicity below one half."""
    return score_toxicity(rows_aside(docs), table(spark, folder, "labels")).where(F.col("toxicity.score") < 0.5).select("row.*")


def drop_poor(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with a quality of 0.3 or more."""
    return score_quality(rows_aside(docs), table(spark, folder, "labels")).where("quality_score >= 0.3").select("row.*")


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-copies."""
    return without_copies(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with a mark in place of each credential."""
    return redact(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token pieces with their ids and places in sequences of 4096 tokens."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"), with_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near_copies", drop_copies),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents``, each stage's result written and read again."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
