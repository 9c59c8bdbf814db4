"""Jobs that judge performers by their place in the network of bands, members and releases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphweave.jobs.common import catalog, graph
from graphweave.plans import bridges, music, names, neighbours, paths
from graphweave.plans.graph import Graph
from graphweave.plans.scenes import scenes
from graphweave.plans.store import write_keyed
from graphweave.session import work_dir


def recommend_performers(spark: SparkSession, folder: str) -> DataFrame:
    """Ten artists or bands for followers of each, by the bands, members and releases they share."""
    return neighbours.recommend(graph(spark, folder))


def fill_missing_styles(spark: SparkSession, folder: str) -> DataFrame:
    """The style of every vertex, taken from its surroundings where it has none of its own."""
    return neighbours.spread_styles(graph(spark, folder))


def performer_closeness(spark: SparkSession, folder: str) -> DataFrame:
    """How close each artist and band is to everybody else."""
    return neighbours.closeness(graph(spark, folder))


def member_graph(spark: SparkSession, folder: str) -> Graph:
    """Artists and bands with their member edges only."""
    cat = catalog(spark, folder)
    nodes = {label: df for label, df in music.slim_nodes(cat).items() if label != "Release"}
    return Graph(nodes, {music.PART_OF_DEF: music.membership_edges(cat)}, slim_nodes=nodes)


def bridge_performers(spark: SparkSession, folder: str) -> DataFrame:
    """Artists and bands whose removal splits their connected part of the member graph."""
    return bridges.bridge_vertices(member_graph(spark, folder))


def music_scenes(spark: SparkSession, folder: str) -> DataFrame:
    """The scene of every vertex: a group tied more closely within than to the rest."""
    return scenes(graph(spark, folder))


def style_distances(spark: SparkSession, folder: str) -> DataFrame:
    """How many steps lead from bands of each style to the nearest band of every other style."""
    g = graph(spark, folder)
    styled = g.node_table("Band").filter("style is not null").select("id", F.col("style").alias("group"))
    return paths.group_distances(g, styled).withColumnsRenamed({"from_group": "from_style", "to_group": "to_style", "members": "bands"})


def build_name_index(spark: SparkSession, folder: str) -> DataFrame:
    """Store artists and bands by every name they are credited under, whatever its case and accents."""
    root = work_dir(spark, "name_index")
    return write_keyed(names.name_index(catalog(spark, folder)), "graphweave_names_" + root.rsplit("/", 1)[-1], f"{root}/names", "search_key")


def find_mentions_in_notes(spark: SparkSession, folder: str) -> DataFrame:
    """Which other artists and bands each performer's notes name."""
    return names.mentions(catalog(spark, folder))
