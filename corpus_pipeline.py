"""From raw documents to padded training batches, in five stages.

Each stage reads all that the one before it kept. All but the last return documents with their
columns unchanged; between stages the documents are written to the shared work folder, so that a
lost executor costs one stage at most. The stages run one after another in the same executors, so
each sets its session to send few texts at a time to Python, which keeps the workers small.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphweave.llm.batch_size import limit_batches
from graphweave.llm.decontamination import without_contaminated
from graphweave.llm.exact_dedup import without_exact_duplicates
from graphweave.llm.jaccard_join import without_similar_documents
from graphweave.llm.jobs import read, vocabulary_path
from graphweave.llm.language_id import UNDETERMINED, language_column
from graphweave.llm.packing import pack
from graphweave.llm.token_counts import token_counts
from graphweave.session import work_dir


def _stage(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    @wraps(step)
    def run_step(spark: SparkSession, docs: DataFrame, sf_dir: str, *args) -> DataFrame:
        limit_batches(spark)
        return step(spark, docs, sf_dir, *args)

    return run_step


@_stage
def language(spark: SparkSession, docs: DataFrame, sf_dir: str, wanted: Collection[str] | None = None) -> DataFrame:
    """Keeps texts whose predicted language is one of ``wanted``.

    Without a choice every language is wanted, and only texts of none go: null, empty or without a
    letter. A text in a language that no labelled row has counts as the most similar one that is known.
    If no row has a label, nothing can be told apart, and again only texts without a letter go.
    """
    lang = language_column(docs)["lang"]
    known = lang != UNDETERMINED if wanted is None else lang.isin([*wanted])
    return docs.filter(F.coalesce(known, F.lit(True)))


@_stage
def exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one row of each group of equal texts."""
    return without_exact_duplicates(docs)


@_stage
def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group linked by similar word shingles."""
    return without_similar_documents(docs)


@_stage
def benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    return without_contaminated(docs, read(spark, sf_dir, "benchmark"))


@_stage
def batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the documents into padded batches, measured in tokens."""
    return pack(token_counts(docs, vocabulary_path()))


STAGES = [
    ("language", language),
    ("exact copies", exact_copies),
    ("near copies", near_copies),
    ("benchmark passages", benchmark_passages),
    ("batches", batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``; returns the batches."""
    docs, folder = read(spark, sf_dir, "documents"), work_dir(spark, "corpus-pipeline")
    for i, (_, stage) in enumerate(STAGES[:-1]):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return STAGES[-1][1](spark, docs, sf_dir)
