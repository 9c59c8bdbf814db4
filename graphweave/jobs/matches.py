"""Jobs that search nodes and match one-hop patterns in the default graph.

Parameters are the examples of the sample questions: the 1980s, metal and
electro styles, names containing 'Mor', the unknown performer 'Artist:2'.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphweave.jobs.common import UNKNOWN_PERFORMER_NAME, catalog
from graphweave.jobs.common import graph as _graph
from graphweave.operators.edges import EDGE_CTES
from graphweave.operators.nodes import first_artists
from graphweave.plans import match
from graphweave.plans.graph import Graph


# ---------------------------------------------------------------- node searches

def scan_artists(spark: SparkSession, folder: str) -> DataFrame:
    """The five Artist nodes with the smallest source id."""
    return first_artists(catalog(spark, folder), 5)


def find_nodes_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """Artist nodes named exactly '[unknown]'."""
    return match.find_nodes(_graph(spark, folder), "Artist", name=UNKNOWN_PERFORMER_NAME).select(
        "id", "label", "iddb", "name"
    )


def search_band_style(spark: SparkSession, folder: str) -> DataFrame:
    """Band nodes whose style contains 'metal'."""
    return match.search_nodes(_graph(spark, folder), "Band", "style", "metal").select(
        "id", "iddb", "name", "style", "year"
    )


def search_artist_name(spark: SparkSession, folder: str) -> DataFrame:
    """Artist nodes whose name contains 'Mor'."""
    return match.search_nodes(_graph(spark, folder), "Artist", "name", "Mor").select(
        "id", "iddb", "name", "style"
    )


def artists_in_eighties(spark: SparkSession, folder: str) -> DataFrame:
    """Name and start year of Artist nodes that began in the 1980s, latest first."""
    return (
        match.nodes_in_range(_graph(spark, folder), "Artist", "begin_date_year", 1980, 1990)
        .select("name", "begin_date_year")
        .orderBy(F.col("begin_date_year").desc())
    )


# ---------------------------------------------------------------- one-hop matches

def eighties_artists_to_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Up to 50 membership edges from 1980s Artist nodes to their bands."""
    g = _graph(spark, folder)
    m = match.match_edges(
        g, "Artist", "Band",
        src_where=(F.col("begin_date_year") >= 1980) & (F.col("begin_date_year") < 1990),
    )
    return (
        m.orderBy(F.col("a.iddb"), F.col("b.iddb"), F.col("e.comment"))
        .limit(50)
        .select(
            F.col("a.id").alias("artist_id"), F.col("a.name").alias("artist_name"),
            F.col("a.begin_date_year").alias("begin_date_year"),
            F.col("e.comment").alias("comment"), F.col("b.id").alias("band_id"),
            F.col("b.name").alias("band_name"),
        )
    )


def _band_member_rows(g: Graph, names: DataFrame, label: str = "Band") -> DataFrame:
    bands = g.node_table(label).join(names.select("name"), "name", "left_semi")
    ids = bands.select(F.col("id").alias("_band"))
    m = match.match_edges(g, "Artist", label)
    return m.join(ids, F.col("b.id") == F.col("_band"), "left_semi")


def _member_columns(m: DataFrame) -> DataFrame:
    return m.select(
        F.col("b.id").alias("band_id"), F.col("b.name").alias("band_name"),
        F.col("e.comment").alias("comment"), F.col("a.id").alias("artist_id"),
        F.col("a.name").alias("artist_name"),
    )


def band_members(spark: SparkSession, folder: str) -> DataFrame:
    """Up to 50 members of the most-linked band's name, one row per edge."""
    g = _graph(spark, folder)
    rows = _band_member_rows(g, match.most_linked_band_name(g))
    return _member_columns(rows.orderBy(F.col("b.iddb"), F.col("a.iddb"), F.col("e.comment")).limit(50))


def band_members_all(spark: SparkSession, folder: str) -> DataFrame:
    """Every member edge into bands with the most-linked band's name."""
    g = _graph(spark, folder)
    return _member_columns(_band_member_rows(g, match.most_linked_band_name(g)))


def metal_band_members(spark: SparkSession, folder: str) -> DataFrame:
    """Up to 500 member edges into bands whose style contains 'metal'."""
    g = _graph(spark, folder)
    m = match.match_edges(g, "Artist", "Band", dst_where=F.col("style").contains("metal"))
    return (
        m.orderBy(F.col("b.iddb"), F.col("a.iddb"), F.col("e.comment"))
        .limit(500)
        .select(
            F.col("b.id").alias("band_id"), F.col("b.name").alias("band_name"),
            F.col("b.style").alias("band_style"), F.col("e.comment").alias("comment"),
            F.col("a.id").alias("artist_id"), F.col("a.name").alias("artist_name"),
        )
    )


def electro_artists_in_metal_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Up to 50 electro-styled artists in metal-styled bands formed before 1990."""
    g = _graph(spark, folder)
    m = match.match_edges(
        g, "Artist", "Band",
        src_where=F.col("style").contains("electro"),
        dst_where=F.col("style").contains("metal") & (F.col("year") < 1990),
    )
    return (
        m.orderBy(F.col("b.id"), F.col("a.id"), F.col("e.comment"))
        .limit(50)
        .select(
            F.col("b.id").alias("band_id"), F.col("b.name").alias("band_name"),
            F.col("b.style").alias("band_style"), F.col("b.year").alias("band_year"),
            F.col("e.comment").alias("comment"), F.col("a.id").alias("artist_id"),
            F.col("a.name").alias("artist_name"), F.col("a.style").alias("artist_style"),
        )
    )


def _neighbour_columns(x: DataFrame, anchor_prefix: str | None) -> list:
    cols = []
    if anchor_prefix:
        cols += [F.col("anchor.id").alias(f"{anchor_prefix}_id"),
                 F.col("anchor.name").alias(f"{anchor_prefix}_name")]
    return cols + [
        "direction", F.col("e.type").alias("type"), F.col("e.comment").alias("comment"),
        F.col("e.refcount").alias("refcount"), F.col("n.id").alias("neighbor_id"),
        F.col("n.label").alias("neighbor_label"), F.col("n.name").alias("neighbor_name"),
    ]


def _first_neighbours(x: DataFrame, prefix: str, limit: int) -> DataFrame:
    ordered = x.orderBy(
        F.col("anchor.id").asc_nulls_first(), F.col("n.id").asc_nulls_first(),
        F.col("e.type").asc_nulls_first(), F.col("e.comment").asc_nulls_first(),
        F.col("e.refcount").asc_nulls_first(),
    ).limit(limit)
    return ordered.select(*_neighbour_columns(ordered, prefix))


def old_metal_band_neighbors(spark: SparkSession, folder: str) -> DataFrame:
    """Up to 50 edges around metal bands formed before 1990."""
    g = _graph(spark, folder)
    anchors = g.node_table("Band").filter(F.col("style").contains("metal") & (F.col("year") < 1990))
    return _first_neighbours(match.expand(g, anchors.select("id", "name"), slim=True), "band", 50)


def artist_name_neighbors(spark: SparkSession, folder: str) -> DataFrame:
    """Up to 50 edges around Artist nodes whose name contains 'Mor'."""
    g = _graph(spark, folder)
    anchors = g.slim_nodes["Artist"].filter(F.col("name").contains("Mor"))
    return _first_neighbours(match.expand(g, anchors.select("id", "name"), slim=True), "artist", 50)


def node_neighborhood(spark: SparkSession, folder: str) -> DataFrame:
    """Every edge touching the unknown-performer node 'Artist:2'."""
    g = _graph(spark, folder)
    anchors = g.vertex_index().filter(F.col("id") == "Artist:2").select("id")
    x = match.expand(g, anchors, slim=True)
    return x.select(*_neighbour_columns(x, None))


# Reference SQL (DuckDB dialect) for the jobs above, over the catalogue tables.
SCAN_ARTISTS_SQL = f"WITH {EDGE_CTES} SELECT * FROM artist_nodes ORDER BY iddb LIMIT 5"

FIND_NODES_BY_NAME_SQL = f"""WITH {EDGE_CTES}
SELECT id, label, iddb, name FROM graph_vertices WHERE label = 'Artist' AND name = '[unknown]'"""

SEARCH_BAND_STYLE_SQL = f"""WITH {EDGE_CTES}
SELECT id, iddb, name, style, year FROM band_nodes WHERE position('metal' IN style) > 0"""

SEARCH_ARTIST_NAME_SQL = f"""WITH {EDGE_CTES}
SELECT id, iddb, name, style FROM artist_nodes WHERE position('Mor' IN name) > 0"""

ARTISTS_IN_EIGHTIES_SQL = f"""WITH {EDGE_CTES}
SELECT name, begin_date_year FROM artist_nodes
WHERE begin_date_year >= 1980 AND begin_date_year < 1990 ORDER BY begin_date_year DESC"""

EIGHTIES_ARTISTS_TO_BANDS_SQL = f"""WITH {EDGE_CTES}
SELECT a.id AS artist_id, a.name AS artist_name, a.begin_date_year, e.comment,
       b.id AS band_id, b.name AS band_name
FROM graph_edges e JOIN artist_nodes a ON a.id = e.src JOIN band_nodes b ON b.id = e.dst
WHERE a.begin_date_year >= 1980 AND a.begin_date_year < 1990
ORDER BY a.iddb, b.iddb, e.comment NULLS FIRST LIMIT 50"""

_TOP_BAND_NAME_CTE = """top_band AS (
  SELECT b.name FROM band_nodes b
  JOIN (SELECT dst, count(*) AS c FROM graph_edges WHERE type = 'PartOf' GROUP BY dst) i ON i.dst = b.id
  ORDER BY i.c DESC, b.iddb LIMIT 1),
member_rows AS (
  SELECT b.id AS band_id, b.name AS band_name, e.comment, a.id AS artist_id, a.name AS artist_name,
         b.iddb AS b_iddb, a.iddb AS a_iddb
  FROM graph_edges e JOIN artist_nodes a ON a.id = e.src JOIN band_nodes b ON b.id = e.dst
  WHERE b.name IN (SELECT name FROM top_band))"""

BAND_MEMBERS_SQL = f"""WITH {EDGE_CTES}, {_TOP_BAND_NAME_CTE}
SELECT band_id, band_name, comment, artist_id, artist_name FROM member_rows
ORDER BY b_iddb, a_iddb, comment NULLS FIRST LIMIT 50"""

BAND_MEMBERS_ALL_SQL = f"""WITH {EDGE_CTES}, {_TOP_BAND_NAME_CTE}
SELECT band_id, band_name, comment, artist_id, artist_name FROM member_rows"""

METAL_BAND_MEMBERS_SQL = f"""WITH {EDGE_CTES}
SELECT b.id AS band_id, b.name AS band_name, b.style AS band_style, e.comment,
       a.id AS artist_id, a.name AS artist_name
FROM graph_edges e JOIN artist_nodes a ON a.id = e.src JOIN band_nodes b ON b.id = e.dst
WHERE position('metal' IN b.style) > 0
ORDER BY b.iddb, a.iddb, e.comment NULLS FIRST LIMIT 500"""

ELECTRO_ARTISTS_IN_METAL_BANDS_SQL = f"""WITH {EDGE_CTES}
SELECT b.id AS band_id, b.name AS band_name, b.style AS band_style, b.year AS band_year, e.comment,
       a.id AS artist_id, a.name AS artist_name, a.style AS artist_style
FROM graph_edges e JOIN artist_nodes a ON a.id = e.src JOIN band_nodes b ON b.id = e.dst
WHERE position('electro' IN a.style) > 0 AND position('metal' IN b.style) > 0 AND b.year < 1990
ORDER BY b.id, a.id, e.comment NULLS FIRST LIMIT 50"""


def _neighbour_sql(anchor_sql: str, prefix: str, limit: int | None) -> str:
    cols = "" if prefix is None else f"x.id AS {prefix}_id, x.name AS {prefix}_name, "
    order = "" if limit is None else (
        f"ORDER BY 1, neighbor_id, type NULLS FIRST, comment NULLS FIRST, refcount NULLS FIRST "
        f"LIMIT {limit}"
    )
    return f"""WITH {EDGE_CTES}, anchors AS ({anchor_sql})
SELECT * FROM (
  SELECT {cols}'out' AS direction, e.type, e.comment, e.refcount,
         v.id AS neighbor_id, v.label AS neighbor_label, v.name AS neighbor_name
  FROM anchors x JOIN graph_edges e ON e.src = x.id JOIN graph_vertices v ON v.id = e.dst
  UNION ALL
  SELECT {cols}'in' AS direction, e.type, e.comment, e.refcount,
         v.id AS neighbor_id, v.label AS neighbor_label, v.name AS neighbor_name
  FROM anchors x JOIN graph_edges e ON e.dst = x.id JOIN graph_vertices v ON v.id = e.src) t
{order}"""


OLD_METAL_BAND_NEIGHBORS_SQL = _neighbour_sql(
    "SELECT id, name FROM band_nodes WHERE position('metal' IN style) > 0 AND year < 1990", "band", 50
)
ARTIST_NAME_NEIGHBORS_SQL = _neighbour_sql(
    "SELECT id, name FROM artist_nodes WHERE position('Mor' IN name) > 0", "artist", 50
)
NODE_NEIGHBORHOOD_SQL = _neighbour_sql(
    "SELECT id, name FROM graph_vertices WHERE id = 'Artist:2'", None, None
)
