"""The graph as pairs of numbers, for searches that pass over it many times.

An id is a text that every row of every round would carry. Numbers are shorter, and the links between
them are stored in buckets, so a round moves what vertices tell each other, but not the links.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphweave.functions.indexing import with_row_index
from graphweave.plans.graph import Graph
from graphweave.plans.paths import _bucket_count, _store


def numbered(g: Graph, folder: str) -> tuple[DataFrame, DataFrame]:
    """(id, node) of every vertex with edges, and (src, dst) once for each two different ones that edges join.

    Both are stored; ``src`` and ``dst`` are numbers like ``node``.
    """
    e = g.edges().select("src", "dst").filter(F.col("src") != F.col("dst"))
    named = _store(e.select(F.least("src", "dst").alias("p"), F.greatest("src", "dst").alias("q")).distinct(), f"{folder}/named")
    ids = _store(named.select(F.explode(F.array("p", "q")).alias("id")).distinct(), f"{folder}/ids")
    names = _store(with_row_index(ids, "node"), f"{folder}/names")
    of = lambda end, node: names.select(F.col("id").alias(end), F.col("node").alias(node))
    return names, _store(named.join(of("p", "src"), "p").join(of("q", "dst"), "q").select("src", "dst"), f"{folder}/numbered")


def both_ways(pairs: DataFrame) -> DataFrame:
    """(a, b): each of ``pairs`` in both orders."""
    return pairs.select(F.inline(F.array(F.struct(F.col("src").alias("a"), F.col("dst").alias("b")),
                                         F.struct(F.col("dst").alias("a"), F.col("src").alias("b")))))


@contextmanager
def bucketed(df: DataFrame, keys: list[str], path: str) -> Iterator[DataFrame]:
    """``df`` stored in buckets of ``keys``, so joins on them do not shuffle it. The table's definition is dropped at the end."""
    spark = df.sparkSession
    n, table = _bucket_count(spark), f"graphweave_links_{uuid.uuid4().hex}"
    df.repartition(n, *keys).write.bucketBy(n, *keys).sortBy(*keys).option("path", path).saveAsTable(table)
    try:
        yield spark.table(table)
    finally:
        spark.sql(f"DROP TABLE {table}")
