"""New versions of a stored graph: brought up to a newer catalogue, or extended by more nodes.

Each change is published whole, so readers see the version before it until everything is there.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphweave.functions.ids import node_id
from graphweave.plans import music, store
from graphweave.plans.graph import EdgeDefinition, Graph
from graphweave.sources.catalog import Catalog


def graph_changes(before: Graph, after: Graph) -> DataFrame:
    """kind, name, added, removed, changed, unchanged of every dataset of ``after``.

    Nodes are matched by id, and changed if any property is another. Edges are matched on all their
    columns, repeated ones one by one, so they are never changed.
    """
    def count(condition, amount=F.lit(1)):
        return F.coalesce(F.sum(F.when(condition, amount)), F.lit(0)).cast("bigint")

    out = []
    for label, new in after.nodes.items():
        old = before.node_table(label).select(*new.columns)
        row = F.struct(*new.columns)
        both = old.select("id", row.alias("old")).join(new.select("id", row.alias("new")), "id", "full")
        same = F.col("old").eqNullSafe(F.col("new"))
        out.append(both.agg(count(F.col("old").isNull()).alias("added"), count(F.col("new").isNull()).alias("removed"),
                            count(F.col("old").isNotNull() & F.col("new").isNotNull() & ~same).alias("changed"),
                            count(same).alias("unchanged")).select(F.lit("node").alias("kind"), F.lit(label).alias("name"), "*"))
    for d, new in after.edges_by_definition.items():
        old = before.edges_by_definition.get(d, new.limit(0)).select(*new.columns)
        times = (old.withColumn("_n", F.lit(-1)).unionAll(new.withColumn("_n", F.lit(1))).groupBy(*new.columns)
                 .agg(F.sum("_n").alias("_more"), F.count(F.when(F.col("_n") > 0, 1)).alias("_new")))
        more = F.col("_more")
        out.append(times.agg(count(more > 0, more).alias("added"), count(more < 0, -more).alias("removed"),
                             F.lit(0).cast("bigint").alias("changed"),
                             count(F.lit(True), F.col("_new") - F.greatest(more, F.lit(0))).alias("unchanged")).select(
            F.lit("edge").alias("kind"), F.lit(d.name).alias("name"), "*"))
    return reduce(DataFrame.unionAll, out)


def refresh_music_graph(spark: SparkSession, root: str, cat: Catalog) -> DataFrame:
    """Bring the graph stored under ``root`` up to the catalogue, as one new version; return what changed.

    Readers see the earlier version until all datasets of the new one are there.
    """
    before = store.load_graph(spark, root)
    return graph_changes(before, music.store_music_graph(cat, root, mode="overwrite"))


TRACK_EDGES = [EdgeDefinition("CollaborateTo", label, "Track", ()) for label in ("Artist", "Band")]


def add_tracks(spark: SparkSession, root: str, feed: DataFrame) -> Graph:
    """Add the feed's tracks by several performers to the graph under ``root``; return the graph.

    Each becomes a Track node with an edge from every Artist and Band credited on it. The other
    datasets stay as they are. Adding a feed again replaces the tracks by the same ones; a whole new
    version of the graph has none until they are added to it.
    """
    g = store.load_graph(spark, root)
    credits = feed.filter("track_id is not null").select("track_id", "artist").distinct()
    tracks = credits.filter("artist is not null").groupBy("track_id").agg(F.count(F.lit(1)).alias("credited")).filter("credited > 1")
    nodes = tracks.select(node_id("Track", "track_id").alias("id"), F.lit("Track").alias("label"), "track_id", "credited")
    edges = {}
    for d in TRACK_EDGES:
        ends = g.node_table(d.src_label).select(F.col("iddb").alias("artist"), F.col("id").alias("src"))
        edges[d] = credits.join(ends, "artist").join(tracks, "track_id", "left_semi").select(
            "src", node_id("Track", "track_id").alias("dst"), F.lit(d.type).alias("type"))
    store.write_together(spark, root, store.graph_datasets(Graph({"Track": nodes}, edges)))
    return store.load_graph(spark, root)


def track_performers(g: Graph) -> DataFrame:
    """id, track_id, credited, performers (ids of the nodes credited, in order) of every Track node."""
    ends = g.edges_between(dst_label="Track").groupBy(F.col("dst").alias("id")).agg(F.sort_array(F.collect_set("src")).alias("performers"))
    return g.node_table("Track").join(ends, "id", "left").select(
        "id", "track_id", "credited", F.coalesce("performers", F.array().cast("array<string>")).alias("performers"))
