"""Node searches and one-hop pattern matches.

Selectors are a label plus an optional ``Column`` predicate over that label's
properties. Matches return three struct columns, ``a`` (source node), ``e``
(edge) and ``b`` (target node), so callers pick the properties they report.

Text predicates use ``Column.contains``: literal, case-sensitive, and NULL on
a NULL property (so a missing style never matches). A limit is always taken
after a total order, so the rows kept do not depend on partitioning; Spark
plans ``orderBy().limit()`` as a top-k (``TakeOrderedAndProject``), never a
full sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphweave.plans.graph import Graph


def _struct_of(df: DataFrame) -> Column:
    return F.struct(*[F.col(c) for c in df.columns])


def scan_nodes(g: Graph, label: str, limit: int, order_by: str = "iddb") -> DataFrame:
    """A handful of nodes of a label: the ``limit`` smallest by ``order_by``."""
    return g.node_table(label).orderBy(order_by).limit(limit)


def find_nodes(g: Graph, label: str, **equals) -> DataFrame:
    """Nodes of a label whose properties equal the given values exactly."""
    df = g.node_table(label)
    for prop, value in equals.items():
        df = df.filter(F.col(prop) == F.lit(value))
    return df


def search_nodes(g: Graph, label: str, prop: str, text: str) -> DataFrame:
    """Nodes of a label whose text property contains ``text`` (case-sensitive)."""
    return g.node_table(label).filter(F.col(prop).contains(text))


def nodes_in_range(g: Graph, label: str, prop: str, lo, hi) -> DataFrame:
    """Nodes with ``lo <= prop < hi`` (half-open; NULL is out)."""
    return g.node_table(label).filter((F.col(prop) >= lo) & (F.col(prop) < hi))


def match_edges(
    g: Graph,
    src_label: str,
    dst_label: str,
    src_where: Column | None = None,
    dst_where: Column | None = None,
    edge_type: str | None = None,
) -> DataFrame:
    """``(a:src_label)-[e]->(b:dst_label)`` with predicates on both ends.

    One row per edge: parallel edges give several rows. Each end is filtered
    before it meets the edges, so selective predicates shrink the joins.
    """
    a = g.node_table(src_label)
    b = g.node_table(dst_label)
    if src_where is not None:
        a = a.filter(src_where)
    if dst_where is not None:
        b = b.filter(dst_where)
    e = g.edges_between(src_label, dst_label, edge_type)
    a_s = a.select(F.col("id").alias("_a"), _struct_of(a).alias("a"))
    b_s = b.select(F.col("id").alias("_b"), _struct_of(b).alias("b"))
    e_s = e.select(F.col("src").alias("_a"), F.col("dst").alias("_b"), _struct_of(e).alias("e"))
    return e_s.join(a_s, "_a").join(b_s, "_b").select("a", "e", "b")


def expand(g: Graph, anchors: DataFrame, direction: str = "both", slim: bool = False) -> DataFrame:
    """Every edge touching an anchor node, with the node at the other end.

    ``anchors`` needs an ``id`` column. Columns: ``anchor`` (struct of the
    anchor's columns), ``direction`` ('out' when the anchor is the source,
    'in' when it is the target), ``e`` (edge struct) and ``n`` (neighbour
    vertex struct). An edge with anchors at both ends gives a row per anchor.
    ``slim=True`` describes neighbours by id, label and name only, which
    spares the joins that compute the other properties.
    """
    if direction not in ("out", "in", "both"):
        raise ValueError("direction must be 'out', 'in' or 'both'")
    edges = g.edges()
    edge = _struct_of(edges).alias("e")
    anchor = anchors.select(F.col("id").alias("_anchor"), _struct_of(anchors).alias("anchor"))
    parts = []
    if direction in ("out", "both"):
        parts.append(edges.select(F.col("src").alias("_anchor"), F.col("dst").alias("_other"),
                                  F.lit("out").alias("direction"), edge))
    if direction in ("in", "both"):
        parts.append(edges.select(F.col("dst").alias("_anchor"), F.col("src").alias("_other"),
                                  F.lit("in").alias("direction"), edge))
    touching = parts[0] if len(parts) == 1 else parts[0].unionAll(parts[1])
    vertices = g.vertex_index() if slim else g.vertices()
    neighbours = vertices.select(F.col("id").alias("_other"), _struct_of(vertices).alias("n"))
    return (
        touching.join(anchor, "_anchor")
        .join(neighbours, "_other")
        .select("anchor", "direction", "e", "n")
    )


def most_linked_artist(g: Graph, edge_type: str = "PartOf") -> DataFrame:
    """One row, ``id`` and ``name``: the Artist member of the most distinct Bands.

    Ties go to the smallest ``iddb``; a one-row DataFrame, as for bands.
    """
    outbound = g.edges_between("Artist", "Band", edge_type).groupBy(F.col("src").alias("id")).agg(
        F.count_distinct("dst").alias("_bands")
    )
    return (
        g.node_table("Artist").join(outbound, "id")
        .orderBy(F.col("_bands").desc(), F.col("iddb").asc())
        .limit(1)
        .select("id", "name")
    )


def most_linked_band_name(g: Graph, edge_type: str = "PartOf") -> DataFrame:
    """One row, ``name``: the Band with the most incoming member edges.

    Ties go to the smallest ``iddb``. Kept as a one-row DataFrame so callers
    join on it instead of pulling the value to the driver.
    """
    inbound = g.edges_between(None, "Band", edge_type).groupBy(F.col("dst").alias("id")).agg(
        F.count(F.lit(1)).alias("_in")
    )
    return (
        g.node_table("Band").join(inbound, "id")
        .orderBy(F.col("_in").desc(), F.col("iddb").asc())
        .limit(1)
        .select("id", "name")
    )
