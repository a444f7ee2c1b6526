"""Jobs over whole tables of documents, pages and embeddings: (session, folder of tables) to a result.

Tokenizer files are read from the folder named by the environment variable
``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuepanel.llm.byte_pairs import round_trip
from valuepanel.llm.fill_middle import fill_in_middle, framed, text_digests
from valuepanel.llm.mixing import mix_sources
from valuepanel.llm.near_copies import near_copies
from valuepanel.llm.near_vectors import link_vectors
from valuepanel.llm.packing import pack_documents
from valuepanel.llm.phrases import collocations
from valuepanel.llm.quality import score_quality
from valuepanel.llm.secrets import secret_digest
from valuepanel.llm.storage import stored
from valuepanel.llm.top_products import top_products
from valuepanel.llm.toxicity import score_toxicity
from valuepanel.llm.warc import archive_pages

ID_HASH = "crc32(cast(cast(doc_id as string) as binary))"
#: A fifth of the documents is held out when classifiers learn labels.
HELD_OUT = f"coalesce({ID_HASH} % 5 = 0, false)"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token pieces and their places in sequences of 4096 tokens."""
    return pack_documents(table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))


def byte_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Every text encoded to byte-pair ids and decoded again, as counts and digests."""
    return round_trip(table(spark, folder, "documents"), tokenizer_file("byte_bpe_multi_50k.tiktoken"))


def linked_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of vectors that are nearly parallel and share a label."""
    return link_vectors(table(spark, folder, "embeddings"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each text is of good quality."""
    scored = score_quality(table(spark, folder, "documents"), table(spark, folder, "labels"), f"not {HELD_OUT}")
    return scored.select("doc_id", F.expr(HELD_OUT).alias("held_out"), F.col("quality_score").alias("score"),
                         (F.col("quality_score") >= 0.3).cast("int").alias("predicted"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to a web archive and read back by its offset."""
    return archive_pages(table(spark, folder, "pages"))


def copied_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-copies that each document belongs to."""
    return near_copies(table(spark, folder, "documents"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each text is toxic, with the places of its toxic words."""
    scored = score_toxicity(table(spark, folder, "documents"), table(spark, folder, "labels"), f"not {HELD_OUT}")
    return scored.select("doc_id", F.expr(HELD_OUT).alias("held_out"), F.col("toxicity.score").alias("score"),
                         (F.col("toxicity.score") >= 0.5).cast("int").alias("predicted"), F.col("toxicity.spans").alias("spans"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every text: counts of each kind, and all spans."""
    return secret_digest(table(spark, folder, "documents"))


def best_products(spark: SparkSession, folder: str) -> DataFrame:
    """The ten highest inner products of every hundredth vector with all others."""
    return top_products(table(spark, folder, "embeddings"), "vec_id % 100 = 0")


def sticky_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words occur together far more often than apart."""
    return collocations(table(spark, folder, "documents"))


def infilled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every text with its middle moved to the end, as digests of it and of the text restored from it."""
    frames = stored(framed(table(spark, folder, "documents")), "text-frames")
    return text_digests(fill_in_middle(frames))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How often a mix of all sources by weight takes each document."""
    return mix_sources(table(spark, folder, "documents"))
