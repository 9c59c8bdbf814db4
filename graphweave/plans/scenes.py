"""Scenes: groups of vertices tied more closely to each other than to the rest of the graph.

Groups are chosen for high modularity by the method of Blondel et al., "Fast unfolding of
communities in large networks" (2008), in rounds that move many vertices at once:

1. Every vertex starts alone. In a round, half of the vertices, drawn anew by a hash, may each join
   the neighbouring group that raises modularity most. Two neighbours thus seldom just swap groups.
2. When few move any more, every group becomes one vertex, its edges are summed, and the rounds
   start again on this smaller graph, until no group joins another.
3. Groups that fell apart on the way are split into their connected pieces, which never lowers
   modularity.

A vertex tells its neighbours its group, and its own row travels along with what it hears, so a round
is one join and two partially aggregated groupings. Vertices are numbers meanwhile, and the links stay
in buckets, so only what is heard is moved. Vertices with many neighbours are copied into parts, as in
the path searches. Each round is written to the shared work folder.
"""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphweave.plans.components import component_links
from graphweave.plans.graph import Graph
from graphweave.plans.numbered import both_ways, bucketed, numbered
from graphweave.plans.paths import HUB_EDGES, _store, _store_counted
from graphweave.session import work_dir

#: Rounds on one graph end when fewer than this share of its vertices move.
SETTLED = 0.02
#: They also end after this many, as vertices that move at once may go round in circles.
TURNS = 6


def _arrange(pairs: DataFrame, weights: DataFrame, folder: str, hub_edges: int, tables: ExitStack) -> tuple[DataFrame, DataFrame]:
    """Vertices (node, k, parts) and links (a, a_k, a_part, b, b_part, w) of one graph, stored.

    ``pairs`` has (a, b, w) in both orders; ``weights`` has (a, k), the edges that end in each vertex.
    ``tables`` keeps the links' table until it is closed.
    """
    parts = F.ceil(F.count(F.lit(1)) / F.lit(hub_edges)).cast("int").alias("parts")
    nodes = _store(pairs.groupBy("a").agg(parts).join(weights, "a").select(F.col("a").alias("node"), "k", "parts"), f"{folder}/nodes")
    of_a = nodes.select(F.col("node").alias("a"), F.col("k").alias("a_k"), F.col("parts").alias("a_parts"))
    of_b = nodes.select(F.col("node").alias("b"), F.col("parts").alias("b_parts"))
    links = pairs.join(of_a, "a").join(of_b, "b").select(
        "a", "a_k", F.pmod(F.xxhash64("b"), "a_parts").cast("int").alias("a_part"),
        "b", F.pmod(F.xxhash64("a"), "b_parts").cast("int").alias("b_part"), "w")
    return nodes, tables.enter_context(bucketed(links, ["b", "b_part"], f"{folder}/links"))


def _told(state: DataFrame, end: str, *columns: str) -> DataFrame:
    """Rows of ``state`` once for each part, named to join the links at ``end``."""
    return state.select(F.col("node").alias(end), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias(f"{end}_part"), *columns)


def _move(state: DataFrame, links: DataFrame, edge_ends: int, turn: int) -> DataFrame:
    """``state`` (node, k, parts, group) after one round, with ``moved``."""
    totals = state.groupBy("group").agg(F.sum("k").alias("total"))
    state = state.join(totals, "group")
    heard = links.join(_told(state, "b", "group", "total"), ["b", "b_part"]).select(
        F.col("a").alias("node"), "group", "total", "w", F.col("a_k").alias("k"), F.lit(0).alias("parts"))
    own = state.select("node", "group", "total", F.lit(0).cast("long").alias("w"), "k", "parts")
    options = heard.unionAll(own).groupBy("node", "group").agg(
        F.sum("w").alias("w"), F.max("total").alias("total"), F.max("k").alias("k"), F.max("parts").alias("parts"))
    here = F.col("parts") > 0
    others = F.col("total") - F.when(here, F.col("k")).otherwise(0)
    gain = F.col("w") - F.col("k") * others / F.lit(float(edge_ends))
    chosen = options.withColumn("gain", gain).groupBy("node").agg(
        F.max("k").alias("k"), F.max("parts").alias("parts"), F.max(F.when(here, F.struct("gain", "group"))).alias("stay"),
        F.max(F.when(~here, F.struct("gain", "group"))).alias("best"))
    may_move = F.pmod(F.xxhash64("node", F.lit(turn)), F.lit(2)) == 0
    moved = F.coalesce(may_move & (F.col("best.gain") > F.col("stay.gain") + 1e-9), F.lit(False))
    return chosen.select("node", "k", "parts", F.when(moved, F.col("best.group")).otherwise(F.col("stay.group")).alias("group"), moved.alias("moved"))


def scenes(g: Graph, folder: str | None = None, hub_edges: int = HUB_EDGES) -> DataFrame:
    """id, scene for every vertex: the smallest id of the group it belongs to.

    Edges count in both directions and parallel ones once. Every group is connected; a vertex without
    edges is alone.
    """
    spark = g.edges().sparkSession
    folder = folder or work_dir(spark, "scenes")
    names, joined_once = numbered(g, folder)
    edge_ends = 2 * joined_once.count()
    vertices = g.vertex_index().select("id")
    if not edge_ends:
        return vertices.select("id", F.col("id").alias("scene"))
    with ExitStack() as tables:
        member = _groups(joined_once, edge_ends, folder, hub_edges, tables)
    inside = (joined_once.join(member.withColumnsRenamed({"id": "src", "group": "of_src"}), "src")
              .join(member.withColumnsRenamed({"id": "dst", "group": "of_dst"}), "dst").filter("of_src = of_dst"))
    pieces = component_links(inside.select("src", "dst"), f"{folder}/pieces")
    piece = _store(names.join(pieces.select(F.col("hi").alias("node"), "lo"), "node", "left").select("id", F.coalesce("lo", "node").alias("piece")),
                   f"{folder}/named_pieces")
    named = piece.join(piece.groupBy("piece").agg(F.min("id").alias("scene")), "piece").select("id", "scene")
    return vertices.join(named, "id", "left").select("id", F.coalesce("scene", "id").alias("scene"))


def _groups(joined_once: DataFrame, edge_ends: int, folder: str, hub_edges: int, tables: ExitStack) -> DataFrame:
    """(id, group) of every numbered vertex; a group may have fallen apart."""
    pairs = both_ways(joined_once).withColumn("w", F.lit(1).cast("long"))
    weights = pairs.groupBy("a").agg(F.sum("w").alias("k"))
    member, level, turn = None, 0, 0
    while True:
        nodes, links = _arrange(pairs, weights, f"{folder}/level_{level}", hub_edges, tables)
        count, quiet, joined = nodes.count(), 0, False
        state = nodes.withColumn("group", F.col("node"))
        # Half of the vertices wait in a round, so one in which none moved may be chance.
        for _ in range(TURNS):
            turn += 1
            state = _store(_move(state, links, edge_ends, turn), f"{folder}/turn_{turn}")
            moved = state.filter("moved").count()
            joined = joined or moved > 0
            quiet = quiet + 1 if moved <= SETTLED * count else 0
            state = state.drop("moved")
            if quiet >= (1 if joined else 3):
                break
        groups = state.select(F.col("node").alias("group"), F.col("group").alias("next"))
        joined = joined and state.select("group").distinct().count() < count
        if member is None:
            member = groups.select(F.col("group").alias("id"), F.col("next").alias("group"))
        elif joined:
            member = _store(member.join(groups, "group", "left").select("id", F.coalesce("next", "group").alias("group")), f"{folder}/member_{level}")
        if not joined:
            break
        by_group = links.join(_told(state, "a", F.col("group").alias("from")), ["a", "a_part"]).join(
            _told(state, "b", F.col("group").alias("to")), ["b", "b_part"])
        pairs, left = _store_counted(by_group.filter(F.col("from") != F.col("to")).groupBy(F.col("from").alias("a"), F.col("to").alias("b"))
                                     .agg(F.sum("w").alias("w")), f"{folder}/pairs_{level}")
        if not left:
            break
        weights = state.groupBy(F.col("group").alias("a")).agg(F.sum("k").alias("k"))
        level += 1
    return member
