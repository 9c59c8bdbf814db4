"""Deleting nodes with their edges, wiping a graph, exporting it in batches.

``detach_delete`` removes the first ``limit`` vertices in id order and every
edge that touches one of them. The deleted set is a top-``limit`` (bounded by
``limit``, so broadcasting it is safe) and the edges are dropped with two
anti-joins. ``wipe_rounds`` reports what repeated deletes would do without
rewriting the graph once per round: the vertices are numbered in id order,
so round ``r`` deletes numbers ``(r-1)*limit .. r*limit-1``, and an edge goes
in the round of its first deleted end.

``export_batches`` hands every row of a dataset to a caller-supplied sink in
batches of a fixed size. Rows are numbered without a global sort and
``batch = number // size``; each batch (at most ``size`` rows) is one group
of ``applyInPandas``, run on the executors. The sink is called with
``(name, batch, pandas.DataFrame)`` and must be idempotent per
(name, batch): a retried task delivers the same batch again. ``export_files``
writes the same batches as Parquet folders, without Python in the tasks.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from graphweave.functions.indexing import rank_by_key, with_row_index
from graphweave.plans.graph import Graph
from graphweave.plans.store import dataset_name

DELETE_LIMIT = 100000
#: Gets a dataset's name, the number of a batch and its rows.
Sink = Callable[[str, int, pd.DataFrame], None]
NODE_BATCH = 20000
EDGE_BATCH = 2000


def detach_delete(g: Graph, limit: int = DELETE_LIMIT,
                  where: Column | None = None) -> tuple[Graph, DataFrame]:
    """(remaining graph, deleted ids): remove the ``limit`` smallest ids and their edges.

    ``where`` restricts the candidates to vertices matching a predicate over
    the vertex columns (for example ``F.col("label") == "Band"``).
    """
    if limit < 1:
        raise ValueError("limit must be at least 1")
    candidates = g.vertices() if where is None else g.vertices().filter(where)
    doomed = candidates.select("id").orderBy("id").limit(limit)
    gone = F.broadcast(doomed)
    nodes = {label: df.join(gone, "id", "left_anti") for label, df in g.nodes.items()}
    edges = {}
    for d, df in g.edges_by_definition.items():
        src_gone = doomed.select(F.col("id").alias("src"))
        dst_gone = doomed.select(F.col("id").alias("dst"))
        edges[d] = df.join(F.broadcast(src_gone), "src", "left_anti").join(
            F.broadcast(dst_gone), "dst", "left_anti"
        ).select(*df.columns)
    return g.replace_tables(nodes, edges), doomed


def delete_summary(before: Graph, after: Graph) -> DataFrame:
    """One row: deleted_nodes, remaining_nodes, remaining_edges."""
    parts = (
        before.vertices().select(F.lit(1).alias("b"), F.lit(0).alias("v"), F.lit(0).alias("e"))
        .unionAll(after.vertices().select(F.lit(0), F.lit(1), F.lit(0)))
        .unionAll(after.edges().select(F.lit(0), F.lit(0), F.lit(1)))
    )
    totals = parts.agg(F.sum("b").alias("b"), F.sum("v").alias("v"), F.sum("e").alias("e"))
    return totals.select(
        (F.coalesce("b", F.lit(0)) - F.coalesce("v", F.lit(0))).cast("bigint").alias("deleted_nodes"),
        F.coalesce("v", F.lit(0)).cast("bigint").alias("remaining_nodes"),
        F.coalesce("e", F.lit(0)).cast("bigint").alias("remaining_edges"),
    )


def wipe_rounds(g: Graph, folder: str, limit: int = DELETE_LIMIT) -> DataFrame:
    """Per round of ``detach_delete(limit)`` until empty: round, deleted_nodes, remaining_edges.

    ``folder`` is a new work folder for the id ranking.
    """
    if limit < 1:
        raise ValueError("limit must be at least 1")
    numbered = rank_by_key(g.vertices().select("id"), "id", folder, "n").withColumn(
        "round", (F.floor(F.col("n") / limit) + 1).cast("int")
    )
    rounds = numbered.select("id", "round")
    src_round = rounds.select(F.col("id").alias("src"), F.col("round").alias("r_src"))
    dst_round = rounds.select(F.col("id").alias("dst"), F.col("round").alias("r_dst"))
    edge_round = (
        g.edges().select("src", "dst").join(src_round, "src").join(dst_round, "dst")
        .select(F.least("r_src", "r_dst").alias("round"))
        .groupBy("round").agg(F.count(F.lit(1)).alias("edges_gone"))
    )
    deleted = rounds.groupBy("round").agg(F.count(F.lit(1)).alias("deleted_nodes"))
    per = deleted.join(edge_round, "round", "left")
    # One row per round (vertex count / limit rows): edges left after a round
    # are those that go in later rounds.
    later = Window.orderBy(F.col("round").desc()).rowsBetween(Window.unboundedPreceding, -1)
    return per.select(
        "round", F.col("deleted_nodes").cast("bigint").alias("deleted_nodes"),
        F.coalesce(F.sum(F.coalesce("edges_gone", F.lit(0))).over(later), F.lit(0))
        .cast("bigint").alias("remaining_edges"),
    )


def export_files(df: DataFrame, name: str, root: str, batch_size: int) -> DataFrame:
    """Write every row of ``df`` to ``<root>/<name>/batch=<n>``; returns (name, batch, rows).

    Spark commits the files of finished tasks only, so a retried task leaves each row once.
    """
    if batch_size < 1:
        raise ValueError("batch_size must be at least 1")
    path = f"{root}/{dataset_name(name)}"
    numbered = with_row_index(df, "_n").withColumn("batch", (F.col("_n") / batch_size).cast("int")).drop("_n")
    numbered.repartition("batch").write.partitionBy("batch").parquet(path)
    return df.sparkSession.read.schema(numbered.schema).parquet(path).groupBy("batch").agg(
        F.count(F.lit(1)).cast("int").alias("rows")
    ).select(F.lit(name).alias("name"), "batch", "rows")


def export_batches(df: DataFrame, name: str, sink: Sink,
                   batch_size: int) -> DataFrame:
    """Send every row of ``df`` to ``sink`` in batches; returns (name, batch, rows).

    The returned DataFrame runs the export when evaluated; evaluate it once
    (store it), as the export job does.
    """
    if batch_size < 1:
        raise ValueError("batch_size must be at least 1")
    numbered = with_row_index(df, "_n").withColumn("_batch", (F.col("_n") / batch_size).cast("int"))

    def send(rows: pd.DataFrame) -> pd.DataFrame:
        batch = int(rows["_batch"].iloc[0])
        sink(name, batch, rows.drop(columns=["_n", "_batch"]))
        return pd.DataFrame({"name": [name], "batch": [batch], "rows": [len(rows)]})

    return numbered.groupBy("_batch").applyInPandas(send, "name string, batch int, rows int")
