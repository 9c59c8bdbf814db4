"""Vertices that hold the graph together: without one of them, its component falls apart.

A vertex holds together as many parts as it is in blocks, a block being a largest set of edges of
which any two lie on a common cycle. An edge to a vertex without other neighbours is a block of its own,
so such edges are cut off first, again and again while they are many.

The blocks of the rest are found from a spanning forest, in the manner of Tarjan
and Vishkin: an edge beside the forest closes a cycle with the tree edges on the way between its
ends, so all of those are in one block. The ways are walked upwards level by level, both ends at
once, until they meet. The forest is built breadth first, so it is shallow. Tree edges that share a
cycle are then joined to blocks like vertices to connected components.
"""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphweave.plans.components import component_links
from graphweave.plans.graph import EdgeDefinition, Graph
from graphweave.plans.paths import HUB_EDGES, _Search, _store, _store_counted, _walk
from graphweave.session import work_dir


# Edges are cut off while a round takes at least this share of them; the search passes over the rest at every level.
CUT_SHARE = 0.1
_JOINED = EdgeDefinition("Joined", "", "", ())


def _cut_dead_ends(g: Graph, folder: str) -> tuple[DataFrame, list[DataFrame]]:
    """Joined pairs (src, dst) without most dead ends, and those cut off; each pair comes once, in one order."""
    ordered = lambda x, y: (F.least(x, y).alias("src"), F.greatest(x, y).alias("dst"))
    rest, size = _store_counted(g.edges().filter("src <> dst").select(*ordered("src", "dst")).distinct(), f"{folder}/joined")
    cut = []
    while size:
        ends = rest.select(F.inline(F.array(F.struct(F.col("src").alias("id"), F.col("dst").alias("other")),
                                            F.struct(F.col("dst").alias("id"), F.col("src").alias("other")))))
        last = ends.groupBy("id").agg(F.count(F.lit(1)).alias("n"), F.min("other").alias("other")).filter("n = 1")
        last, n = _store_counted(last.select(*ordered("id", "other")).distinct(), f"{folder}/cut_{len(cut)}")
        if n < CUT_SHARE * size:
            break
        cut.append(last)
        rest, size = _store(rest.join(last, ["src", "dst"], "left_anti"), f"{folder}/rest_{len(cut)}"), size - n
    return rest, cut


def _store_by(df: DataFrame, level: str, path: str) -> DataFrame:
    """``df`` stored with a folder for each ``level``, so that a round reads the rows of its own level only."""
    df.write.partitionBy(level).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _forest(g: Graph, folder: str, hub_edges: int) -> tuple[DataFrame, DataFrame, int]:
    """Joined pairs with the level of both ends, each vertex's parent, and the number of levels."""
    spark = g.edges().sparkSession
    roots = component_links(g.edges(), f"{folder}/components").select(F.col("lo").alias("id")).distinct()
    with _Search(g, spark, f"{folder}/search", hub_edges) as search:
        start = _store(roots.join(search.parts.withColumnRenamed("a", "id"), "id").select(
            F.col("id").alias("origin"), F.col("id").alias("node"), "parts"), f"{folder}/search/level_0")
        levels = _walk(search, start, None)
        level = reduce(DataFrame.unionAll, [start.select(F.col("node").alias("id"), F.lit(0).alias("hops")),
                                            *(x.select("id", "hops") for x in levels)])
        of = lambda end: level.select(F.col("id").alias(end), F.col("hops").alias(f"{end}_level"))
        pairs = _store(search.adj.select("a", "b").join(of("a"), "a").join(of("b"), "b"), f"{folder}/pairs")
    parents = _store_by(pairs.filter("b_level = a_level - 1").groupBy("a", "a_level").agg(F.min("b").alias("parent"))
                        .select(F.col("a").alias("id"), F.col("a_level").alias("level"), "parent"), "level", f"{folder}/parents")
    return pairs, parents, len(levels)


def _cycle_links(pairs: DataFrame, parents: DataFrame, depth: int, folder: str) -> DataFrame | None:
    """(src, dst): tree edges, each named by its lower end, that share a cycle."""
    tree = parents.select(F.col("id").alias("a"), F.col("parent").alias("b"))
    beside = _store_by(pairs.filter("a_level > b_level or (a_level = b_level and a < b)").join(tree, ["a", "b"], "left_anti"),
                       "a_level", f"{folder}/beside")
    ordered = lambda x, y: (F.least(x, y).alias("a"), F.greatest(x, y).alias("b"))
    links, climbing = [], None
    for level in range(depth, 0, -1):
        here = parents.filter(F.col("level") == level).select(F.col("id").alias("a"), F.col("parent").alias("a_up"))
        # Ends on one level, and ends one level apart, of which the lower one climbs first.
        even = beside.filter((F.col("a_level") == level) & (F.col("b_level") == level)).select("a", "b")
        even = even if climbing is None else even.unionAll(climbing.select("a", "b"))
        even = even.distinct().join(here, "a").join(here.select(F.col("a").alias("b"), F.col("a_up").alias("b_up")), "b")
        uneven = beside.filter((F.col("a_level") == level) & (F.col("b_level") == level - 1)).select("a", "b").join(here, "a")
        apart = F.col("a_up") != F.col("b_up")
        steps = even.select("a", "b", F.when(apart, F.col("a_up")).alias("a_up"), F.when(apart, F.col("b_up")).alias("b_up")).unionAll(
            uneven.select("a", F.lit(None).cast("string").alias("b"), "a_up", F.col("b").alias("b_up")))
        steps, size = _store_counted(steps, f"{folder}/steps_{level}")
        if not size:
            climbing = None
            continue
        links += [steps.filter("b is not null").select(F.col("a").alias("src"), F.col("b").alias("dst")),
                  steps.filter("a_up is not null").select(F.col("a").alias("src"), F.col("a_up").alias("dst")),
                  steps.filter("b is not null and b_up is not null").select(F.col("b").alias("src"), F.col("b_up").alias("dst"))]
        climbing = steps.filter("a_up is not null").select(*ordered(F.col("a_up"), F.col("b_up"))).distinct()
    return reduce(DataFrame.unionAll, links) if links else None


def bridge_vertices(g: Graph, hub_edges: int = HUB_EDGES) -> DataFrame:
    """id, label, name, parts of the vertices without which their component falls into ``parts`` >= 2 parts.

    The graph is taken undirected, over every edge type; parallel edges count once.
    """
    spark = g.edges().sparkSession
    folder = work_dir(spark, "bridges")
    rest, cut = _cut_dead_ends(g, folder)
    core = replace(g, edges_by_definition={_JOINED: rest.withColumn("type", F.lit(_JOINED.type))})
    pairs, parents, depth = _forest(core, folder, hub_edges)
    links = _cycle_links(pairs, parents, depth, folder) if depth else None
    block = parents.select("id", "parent", F.col("id").alias("block"))
    if links is not None:
        joined = component_links(links, f"{folder}/blocks").select(F.col("hi").alias("id"), "lo")
        block = parents.join(joined, "id", "left").select("id", "parent", F.coalesce("lo", "id").alias("block"))
    members = block.select("block", F.explode(F.array("id", "parent")).alias("id")).distinct().select("id")
    members = reduce(DataFrame.unionAll, [x.select(F.explode(F.array("src", "dst")).alias("id")) for x in cut], members)
    parts = members.groupBy("id").agg(F.count(F.lit(1)).alias("parts")).filter("parts > 1")
    return g.vertex_index().join(parts, "id").select("id", "label", "name", "parts")
