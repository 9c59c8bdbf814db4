"""Corpus jobs over a folder of tables: each takes ``(spark, folder)`` and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphweave.llm.decontamination import contaminated
from graphweave.llm.exact_dedup import exact_duplicates
from graphweave.llm.jaccard_join import similar_documents
from graphweave.llm.language_id import identify_languages
from graphweave.llm.lexical_search import search
from graphweave.llm.packing import pack
from graphweave.llm.quality import score_quality
from graphweave.llm.repeated_lines import without_repeated_lines
from graphweave.llm.repeated_spans import repeated_spans
from graphweave.llm.sharding import shuffle_into_shards
from graphweave.llm.token_counts import token_counts
from graphweave.llm.url_rules import judge_urls

SHARDS = 40
URL_RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def vocabulary_path() -> str:
    """The byte-level BPE vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _id_remainder(divisor: int):
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, whole or in another order, and the items they hold."""
    return contaminated(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What every document loses when strings of 100 bytes that occur earlier are removed."""
    return repeated_spans(read(spark, folder, "documents"))


def linked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by similar word shingles."""
    return similar_documents(read(spark, folder, "documents"))


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which copy of every document stays, by whole text."""
    return exact_duplicates(read(spark, folder, "documents"))


def packed_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Training batches of all documents, measured in tokens."""
    return pack(token_counts(read(spark, folder, "documents"), vocabulary_path()))


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document in a reproducible global shuffle."""
    text = F.coalesce("text", F.lit(""))
    rows = read(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return shuffle_into_shards(rows, ["doc_id", "text_crc32", "size"], SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "row")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that a document is of good quality; a quarter of the ids is kept from training."""
    held_out = F.coalesce(_id_remainder(4) == 2, F.lit(False))
    docs = read(spark, folder, "documents").select("doc_id", "text")
    return score_quality(docs, read(spark, folder, "labels"), ~held_out).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 1024 tokens."""
    return token_counts(read(spark, folder, "documents"), vocabulary_path())


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a fifth of the ids is kept from training."""
    docs = read(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(_id_remainder(5) == 0, F.lit(False))
    return identify_languages(docs, docs.filter(~held_out)).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the site rules allow or block each page."""
    rules = spark.createDataFrame(URL_RULES, "rule string, verdict string")
    return judge_urls(read(spark, folder, "pages").select("page_id", "url"), rules).drop("url")


def shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What every document loses when lines that many documents share are removed."""
    return without_repeated_lines(read(spark, folder, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.encode("text", "UTF-8"), 256).alias("kept_sha256"))


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match the words of each benchmark item best."""
    return search(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
