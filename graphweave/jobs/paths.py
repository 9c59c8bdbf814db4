"""Jobs that search paths and components in the default graph.

The anchor node of the distance jobs is the Band with the most incoming
member edges (ties: smallest iddb): a well connected node whose reach grows
with the catalogue. It is found as a one-row DataFrame and joined, never
pulled to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from graphweave.jobs.common import UNKNOWN_PERFORMER_NAME
from graphweave.jobs.common import graph as _graph
from graphweave.operators.edges import EDGE_CTES
from graphweave.plans import components, match, paths


def _anchor(g) -> DataFrame:
    return match.most_linked_band_name(g).select("id")


def hop_distances_from_node(spark: SparkSession, folder: str) -> DataFrame:
    """Every vertex within six undirected hops of the most-linked band."""
    g = _graph(spark, folder)
    d = paths.hop_distances(g, _anchor(g), 6)
    return d.join(g.vertex_index().select("id", "label"), "id").select("id", "label", "hops")


def artist_ego_network(spark: SparkSession, folder: str) -> DataFrame:
    """The edges among every vertex within two hops of the artist in the most bands."""
    g = _graph(spark, folder)
    return paths.ego_network(g, match.most_linked_artist(g).select("id"), 2)


def reach_summary(spark: SparkSession, folder: str) -> DataFrame:
    """How far the most-linked band reaches: within six hops, at all, farthest."""
    g = _graph(spark, folder)
    return paths.reach_summary(g, _anchor(g), 6)


def shortest_path_between_named(spark: SparkSession, folder: str) -> DataFrame:
    """Shortest paths from bands named like the most-linked band to '[unknown]' artists."""
    g = _graph(spark, folder)
    names = match.most_linked_band_name(g).select("name")
    sources = g.node_table("Band").join(names, "name", "left_semi").select("id")
    targets = match.find_nodes(g, "Artist", name=UNKNOWN_PERFORMER_NAME).select("id")
    return paths.shortest_paths(g, sources, targets, 10)


def shortest_paths_artist_to_metal_bands(spark: SparkSession, folder: str) -> DataFrame:
    """From each '[unknown]' artist, one shortest path to each metal band within six hops."""
    g = _graph(spark, folder)
    sources = match.find_nodes(g, "Artist", name=UNKNOWN_PERFORMER_NAME).select("id")
    targets = match.search_nodes(g, "Band", "style", "metal").select("id")
    return paths.shortest_paths(g, sources, targets, 6)


def shortest_paths_metal_to_electro_bands(spark: SparkSession, folder: str) -> DataFrame:
    """The five closest (metal band, electro band) pairs within eight hops."""
    g = _graph(spark, folder)
    sources = match.search_nodes(g, "Band", "style", "metal").select("id")
    targets = match.search_nodes(g, "Band", "style", "electro").select("id")
    return paths.shortest_paths(g, sources, targets, 8, limit=5)


def connected_components(spark: SparkSession, folder: str) -> DataFrame:
    """The component (smallest member id) of every vertex."""
    return components.connected_components(_graph(spark, folder))


def component_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Vertices per connected component, in total and per label."""
    return components.component_sizes(_graph(spark, folder))


# Reference SQL (DuckDB dialect): distances by a bounded recursive search.
HOP_DISTANCES_FROM_NODE_SQL = f"""WITH RECURSIVE {EDGE_CTES},
anchor AS (
  SELECT b.id FROM band_nodes b
  JOIN (SELECT dst, count(*) AS c FROM graph_edges WHERE type = 'PartOf' GROUP BY dst) i ON i.dst = b.id
  ORDER BY i.c DESC, b.iddb LIMIT 1),
adj AS (SELECT src AS a, dst AS b FROM graph_edges UNION SELECT dst, src FROM graph_edges),
walk(node, hops) AS (
  SELECT id, 0 FROM anchor
  UNION
  SELECT adj.b, walk.hops + 1 FROM walk JOIN adj ON adj.a = walk.node WHERE walk.hops < 6),
dist AS (SELECT node, min(hops) AS hops FROM walk GROUP BY node)
SELECT d.node AS id, v.label, CAST(d.hops AS INTEGER) AS hops
FROM dist d JOIN graph_vertices v ON v.id = d.node WHERE d.hops > 0"""


# Reference SQL (DuckDB dialect): the two-hop neighbourhood and the edges inside it.
ARTIST_EGO_NETWORK_SQL = f"""WITH RECURSIVE {EDGE_CTES},
centre AS (
  SELECT a.id FROM artist_nodes a
  JOIN (SELECT src, count(DISTINCT dst) AS c FROM membership_edges GROUP BY src) m ON m.src = a.id
  ORDER BY m.c DESC, a.iddb LIMIT 1),
adj AS (SELECT src AS a, dst AS b FROM graph_edges UNION SELECT dst, src FROM graph_edges),
walk(node, hops) AS (
  SELECT id, 0 FROM centre
  UNION
  SELECT adj.b, walk.hops + 1 FROM walk JOIN adj ON adj.a = walk.node WHERE walk.hops < 2),
near AS (SELECT node, min(hops) AS hops FROM walk GROUP BY node)
SELECT e.src, CAST(s.hops AS INTEGER) AS src_hops, e.dst, CAST(d.hops AS INTEGER) AS dst_hops, e.type
FROM graph_edges e JOIN near s ON s.node = e.src JOIN near d ON d.node = e.dst"""
