"""What a vertex's neighbours say about it: suggestions, a missing style, and how central it is.

The graph is walked undirected, over every edge type, and parallel edges count once. Spreading over
the graph uses the adjacency of the path searches, in which hubs are split, and writes each round to
the shared work folder.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from graphweave.operators.pairs import TILE_ROWS, co_member_pairs
from graphweave.plans.closeness import closeness as closeness_sums
from graphweave.plans.graph import Graph
from graphweave.plans.paths import HUB_EDGES, _Search, _store, _store_counted
from graphweave.session import work_dir

PERFORMERS = ("Artist", "Band")


def neighbour_pairs(g: Graph) -> DataFrame:
    """(a, b): every two different vertices that an edge joins, in both orders."""
    e = g.edges().select("src", "dst").filter(F.col("src") != F.col("dst"))
    return e.select(F.inline(F.array(F.struct(F.col("src").alias("a"), F.col("dst").alias("b")),
                                     F.struct(F.col("dst").alias("a"), F.col("src").alias("b"))))).distinct()


def recommend(g: Graph, top: int = 10, labels: tuple[str, ...] = PERFORMERS, tile_rows: int = TILE_ROWS) -> DataFrame:
    """id, rank, suggested, score: the ``top`` vertices that share most with each, but are no neighbours of it.

    A shared neighbour counts 1 / ln(number of its neighbours), so that one whom everybody knows
    says little (Adamic and Adar). Only vertices of ``labels`` are compared; any may be shared.
    Equal scores, to six decimals, are ranked by id.
    """
    spark = g.edges().sparkSession
    pairs = _store(neighbour_pairs(g), f"{work_dir(spark, 'recommend')}/pairs")
    # One who has a single neighbour is shared by nobody.
    known = pairs.groupBy("a").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("a", (1 / F.log("n")).alias("weight"))
    wanted = g.vertex_index().filter(F.col("label").isin(*labels)).select(F.col("id").alias("b"))
    links = pairs.join(known, "a").join(wanted, "b", "left_semi")
    shared = co_member_pairs(links, "a", "b", "a", "b", "score", tile_rows, weight="weight").join(pairs, ["a", "b"], "left_anti")
    both = shared.select("score", F.inline(F.array(F.struct(F.col("a").alias("id"), F.col("b").alias("suggested")),
                                                   F.struct(F.col("b").alias("id"), F.col("a").alias("suggested")))))
    both = both.withColumn("score", F.round("score", 6))
    rank = F.row_number().over(Window.partitionBy("id").orderBy(F.desc("score"), "suggested"))
    return both.withColumn("rank", rank).filter(F.col("rank") <= top).select("id", "rank", "suggested", "score")


def spread_styles(g: Graph, hub_edges: int = HUB_EDGES) -> DataFrame:
    """id, style, round for every vertex: its own style, or the one prevailing among its neighbours.

    Styles spread in rounds. A vertex without one takes the most frequent style of its neighbours
    that have one, of equally frequent ones the first in binary order. All neighbours that have one
    by then got it in the round before, so only those are asked.
    """
    spark = g.edges().sparkSession
    own = reduce(DataFrame.unionAll, [g.node_table(x).select("id", "style") for x in PERFORMERS if x in g.nodes]).filter("style is not null")
    with _Search(g, spark, work_dir(spark, "styles"), hub_edges) as search:
        parts = search.parts.withColumnRenamed("a", "id")
        cur = _store(own.join(parts, "id", "left").select(F.col("id").alias("node"), F.coalesce("parts", F.lit(1)).alias("parts"), "style"),
                     f"{search.folder}/styles_0")
        rounds, seen = [cur], cur.select("node")
        while True:
            votes = (search.expand(cur).select(F.col("b").alias("node"), F.col("b_parts").alias("parts"), "style")
                     .groupBy("node", "parts", "style").agg(F.count(F.lit(1)).alias("n")).join(seen, "node", "left_anti"))
            best = votes.groupBy("node", "parts").agg(F.min(F.struct(-F.col("n"), "style")).alias("best"))
            gained, size = _store_counted(best.select("node", "parts", "best.style"), f"{search.folder}/styles_{len(rounds)}")
            if not size:
                break
            # Neighbours of the last round's vertices got theirs at most one round before those.
            seen = cur.select("node").unionAll(gained.select("node"))
            cur = gained
            rounds.append(gained)
    styled = reduce(DataFrame.unionAll, [df.select(F.col("node").alias("id"), "style", F.lit(i).alias("round")) for i, df in enumerate(rounds)])
    return g.vertex_index().select("id").join(styled, "id", "left").select("id", "style", "round")


def closeness(g: Graph, labels: tuple[str, ...] = PERFORMERS) -> DataFrame:
    """id, name, closeness of the vertices of ``labels``: the sum of 1 / distance to all that they reach."""
    return closeness_sums(g, labels)
