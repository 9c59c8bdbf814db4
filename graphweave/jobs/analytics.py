"""Jobs that aggregate over the default graph: degrees, hubs, pairs, counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphweave.jobs.common import catalog as _cat
from graphweave.jobs.common import graph as _graph
from graphweave.operators.edges import EDGE_CTES
from graphweave.operators.nodes import artist_node_keys, band_node_keys
from graphweave.plans import analytics


def node_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """In, out and total edges of every vertex."""
    return analytics.node_degrees(_graph(spark, folder)).select(
        "id", "label", "in_degree", "out_degree", "degree"
    )


def isolated_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Vertices that no edge touches."""
    return analytics.isolated_nodes(_graph(spark, folder))


def top_hub_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty vertices with the most edges."""
    return analytics.top_hub_nodes(_graph(spark, folder), 20)


def parallel_edge_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Node pairs joined by more than one edge of the same type."""
    return analytics.parallel_edge_pairs(_graph(spark, folder))


def shared_member_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of bands sharing members."""
    return analytics.shared_member_bands(_graph(spark, folder))


def co_credited_artist_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of artists credited together on releases."""
    return analytics.co_credited_artist_pairs(_graph(spark, folder))


def artist_release_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Each artist's collaboration releases and credit use counts."""
    return analytics.artist_release_counts(_graph(spark, folder))


def band_member_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Each band's distinct members and member edges."""
    return analytics.band_member_counts(_graph(spark, folder))


def style_affinity(spark: SparkSession, folder: str) -> DataFrame:
    """Member edges per (artist style, band style), with their lift over chance."""
    return analytics.style_affinity(_graph(spark, folder))


def style_node_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Artist and Band nodes per exact style."""
    return analytics.style_node_counts(_graph(spark, folder))


def band_style_links(spark: SparkSession, folder: str) -> DataFrame:
    """Member edges by member style and band style."""
    return analytics.band_style_links(_graph(spark, folder))


def release_status_language_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Release nodes per status and language."""
    return analytics.release_status_language_counts(_graph(spark, folder))


def release_collaborators(spark: SparkSession, folder: str) -> DataFrame:
    """How many Artist and Band nodes are credited on each Release node."""
    return analytics.release_collaborators(_graph(spark, folder))


def artist_band_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many bands each Artist node is a member of."""
    return analytics.artist_band_counts(_graph(spark, folder))


def artist_type_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per performer type: performers, and how many became Artist or Band nodes."""
    cat = _cat(spark, folder)
    a = artist_node_keys(cat).select(F.col("iddb").alias("id"), F.lit(1).alias("_a"))
    b = band_node_keys(cat).select(F.col("iddb").alias("id"), F.lit(1).alias("_b"))
    flagged = cat.artist.select("id", "type").join(a, "id", "left").join(b, "id", "left")
    return flagged.groupBy("type").agg(
        F.count(F.lit(1)).alias("performers"),
        F.count("_a").alias("artist_nodes"),
        F.count("_b").alias("band_nodes"),
    )


# Reference SQL (DuckDB dialect).
NODE_DEGREES_SQL = f"""WITH {EDGE_CTES},
ends AS (SELECT src AS id, 0 AS i, 1 AS o FROM graph_edges
         UNION ALL SELECT dst, 1, 0 FROM graph_edges)
SELECT v.id, v.label, coalesce(sum(e.i), 0) AS in_degree, coalesce(sum(e.o), 0) AS out_degree,
       coalesce(sum(e.i), 0) + coalesce(sum(e.o), 0) AS degree
FROM graph_vertices v LEFT JOIN ends e ON e.id = v.id GROUP BY v.id, v.label"""

ISOLATED_NODES_SQL = f"""WITH {EDGE_CTES}
SELECT id, label, name FROM graph_vertices
WHERE id NOT IN (SELECT src FROM graph_edges) AND id NOT IN (SELECT dst FROM graph_edges)"""

TOP_HUB_NODES_SQL = f"""WITH {EDGE_CTES},
ends AS (SELECT src AS id FROM graph_edges UNION ALL SELECT dst FROM graph_edges),
deg AS (SELECT v.id, v.label, v.name, count(e.id) AS degree
        FROM graph_vertices v LEFT JOIN ends e ON e.id = v.id GROUP BY v.id, v.label, v.name)
SELECT CAST(row_number() OVER (ORDER BY degree DESC, id) AS INTEGER) AS rank, id, label, name, degree
FROM deg ORDER BY degree DESC, id LIMIT 20"""

PARALLEL_EDGE_PAIRS_SQL = f"""WITH {EDGE_CTES}
SELECT src, dst, type, count(*) AS edges FROM graph_edges GROUP BY src, dst, type HAVING count(*) >= 2"""

SHARED_MEMBER_BANDS_SQL = f"""WITH {EDGE_CTES},
m AS (SELECT DISTINCT src, dst FROM graph_edges WHERE type = 'PartOf')
SELECT x.dst AS band_a, y.dst AS band_b, count(*) AS shared
FROM m x JOIN m y ON x.src = y.src AND x.dst < y.dst GROUP BY 1, 2"""

CO_CREDITED_ARTIST_PAIRS_SQL = f"""WITH {EDGE_CTES},
c AS (SELECT DISTINCT src, dst FROM artist_collaboration_edges)
SELECT x.src AS artist_a, y.src AS artist_b, count(*) AS releases
FROM c x JOIN c y ON x.dst = y.dst AND x.src < y.src GROUP BY 1, 2"""

ARTIST_RELEASE_COUNTS_SQL = f"""WITH {EDGE_CTES}
SELECT a.id, a.name, count(DISTINCT e.dst) AS releases, coalesce(sum(e.refcount), 0) AS refcount_sum
FROM artist_nodes a LEFT JOIN artist_collaboration_edges e ON e.src = a.id GROUP BY a.id, a.name"""

BAND_MEMBER_COUNTS_SQL = f"""WITH {EDGE_CTES}
SELECT b.id, b.name, b.style, b.year, count(DISTINCT e.src) AS members, count(e.src) AS edges
FROM band_nodes b LEFT JOIN membership_edges e ON e.dst = b.id GROUP BY b.id, b.name, b.style, b.year"""

STYLE_NODE_COUNTS_SQL = f"""WITH {EDGE_CTES}
SELECT label, style, count(*) AS nodes FROM
  (SELECT label, style FROM artist_nodes UNION ALL SELECT label, style FROM band_nodes) s
GROUP BY label, style"""

BAND_STYLE_LINKS_SQL = f"""WITH {EDGE_CTES}
SELECT a.style AS artist_style, b.style AS band_style, count(*) AS edges
FROM membership_edges e JOIN artist_nodes a ON a.id = e.src JOIN band_nodes b ON b.id = e.dst
GROUP BY 1, 2"""

STYLE_AFFINITY_SQL = f"""WITH {EDGE_CTES},
links AS (
  SELECT a.style AS artist_style, b.style AS band_style, count(*) AS edges
  FROM membership_edges e JOIN artist_nodes a ON a.id = e.src JOIN band_nodes b ON b.id = e.dst
  WHERE a.style IS NOT NULL AND b.style IS NOT NULL GROUP BY 1, 2),
ma AS (SELECT artist_style, sum(edges) AS artist_style_edges FROM links GROUP BY 1),
mb AS (SELECT band_style, sum(edges) AS band_style_edges FROM links GROUP BY 1)
SELECT l.artist_style, l.band_style, l.edges, ma.artist_style_edges, mb.band_style_edges,
       CAST(l.edges * (SELECT sum(edges) FROM links) AS DOUBLE)
         / (ma.artist_style_edges * mb.band_style_edges) AS lift
FROM links l JOIN ma USING (artist_style) JOIN mb USING (band_style)"""

RELEASE_STATUS_LANGUAGE_COUNTS_SQL = f"""WITH {EDGE_CTES}
SELECT status, language, count(*) AS releases FROM release_nodes GROUP BY status, language"""

ARTIST_TYPE_SUMMARY_SQL = f"""WITH {EDGE_CTES}
SELECT a.type, count(*) AS performers, count(an.iddb) AS artist_nodes, count(bn.iddb) AS band_nodes
FROM artist a LEFT JOIN artist_nodes an ON an.iddb = a.id LEFT JOIN band_nodes bn ON bn.iddb = a.id
GROUP BY a.type"""

RELEASE_COLLABORATORS_SQL = f"""WITH {EDGE_CTES},
c AS (SELECT DISTINCT src, dst FROM graph_edges WHERE type = 'CollaborateTo')
SELECT r.id, r.name, count(*) FILTER (WHERE c.src LIKE 'Artist:%') AS artists,
       count(*) FILTER (WHERE c.src LIKE 'Band:%') AS bands
FROM release_nodes r LEFT JOIN c ON c.dst = r.id GROUP BY r.id, r.name"""

ARTIST_BAND_COUNTS_SQL = f"""WITH {EDGE_CTES}
SELECT a.id, a.name, count(DISTINCT e.dst) AS bands, count(e.dst) AS edges
FROM artist_nodes a LEFT JOIN membership_edges e ON e.src = a.id GROUP BY a.id, a.name"""
