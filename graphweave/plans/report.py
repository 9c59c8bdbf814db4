"""Load report: rows per node label and edge definition, and dropped candidates.

The report is itself a lazy DataFrame: one global aggregate per dataset (so an
empty dataset still reports 0) plus one aggregate over the dropped
candidates. Counting a stored Parquet dataset reads only file footers.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphweave.plans.graph import EdgeDefinition, Graph


def count_rows(df: DataFrame, kind: str, name: str) -> DataFrame:
    """One row (kind, name, rows) counting ``df``; 0 for an empty table."""
    return df.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(kind).alias("kind"), F.lit(name).alias("name"), "rows"
    )


def report_from_tables(
    nodes: dict[str, DataFrame],
    edges: dict[EdgeDefinition, DataFrame],
    dropped: DataFrame | None,
) -> DataFrame:
    """kind, name, rows, unresolved for the given node and edge tables."""
    parts = [count_rows(df, "node", label) for label, df in nodes.items()]
    parts += [count_rows(df, "edge", d.name) for d, df in edges.items()]
    counts = reduce(lambda a, b: a.unionAll(b), parts)
    if dropped is None:
        return counts.withColumn("unresolved", F.lit(0).cast("bigint"))
    failed = dropped.groupBy(F.col("definition").alias("name")).agg(
        F.count(F.lit(1)).alias("failed")
    )
    return counts.join(failed, "name", "left").select(
        "kind", "name", "rows", F.coalesce("failed", F.lit(0)).cast("bigint").alias("unresolved")
    )


def load_report(g: Graph) -> DataFrame:
    """The report of a built (not stored) graph."""
    return report_from_tables(g.nodes, g.edges_by_definition, g.candidates_dropped)
