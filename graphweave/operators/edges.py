"""Edge candidates of the music graph and their resolution against nodes.

Edge queries over-produce: they pick (source key, property, target key)
triples without checking what the ends became. A candidate becomes an edge
only when its source key is a node of the required source label and its target
key a node of the required target label; otherwise it is *unresolved*.

* PartOf (Artist -> Band): distinct (member, group credit, group) of links.
  A member linked to one band under two credits gets two parallel edges.
* CollaborateTo (Artist -> Release, Band -> Release): distinct
  (performer, credit use count, release) over credits naming more than one
  performer. The same candidates are resolved twice, once per source label.

Collaboration candidates are computed without a final DISTINCT: credit names
are de-duplicated per credit first, and a release carries exactly one credit,
so each (performer, release) pair arises once. Credits with many releases are
hot join keys; adaptive execution splits those partitions at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphweave.functions.ids import node_id
from graphweave.operators.nodes import NODE_CTES
from graphweave.sources.catalog import Catalog

PART_OF = "PartOf"
COLLABORATE_TO = "CollaborateTo"


def membership_candidates(cat: Catalog) -> DataFrame:
    """Distinct (member_id, comment, group_id) of links between known performers."""
    known = cat.artist.select("id")
    links = cat.l_artist_artist.select(
        F.col("entity0").alias("member_id"), F.col("entity1_credit").alias("comment"),
        F.col("entity1").alias("group_id"),
    )
    return (
        links.join(known.withColumnRenamed("id", "member_id"), "member_id", "left_semi")
        .join(known.withColumnRenamed("id", "group_id"), "group_id", "left_semi")
        .select("member_id", "comment", "group_id")
        .distinct()
    )


def collaboration_candidates(cat: Catalog) -> DataFrame:
    """(artist, refcount, release_id) for every performer on a multi-performer release."""
    credits = cat.artist_credit.filter(F.col("artist_count") > 1).select(
        F.col("id").alias("credit"), F.col("ref_count").alias("refcount")
    )
    names = cat.artist_credit_name.select(F.col("artist_credit").alias("credit"), "artist").distinct()
    releases = cat.releases.select(F.col("id").alias("release_id"), F.col("artist_credit").alias("credit"))
    return (
        names.join(credits, "credit")
        .join(releases, "credit")
        .select("artist", "refcount", "release_id")
    )


def resolve(
    candidates: DataFrame,
    src_key: str,
    src_label: str,
    src_keys: DataFrame,
    dst_key: str,
    dst_label: str,
    dst_keys: DataFrame,
    edge_type: str,
    prop: str,
    prop_name: str | None = None,
) -> DataFrame:
    """Keep candidates whose ends are nodes; columns src, dst, type, <prop_name>."""
    s = src_keys.select(F.col("iddb").alias(src_key))
    d = dst_keys.select(F.col("iddb").alias(dst_key))
    return (
        candidates.join(s, src_key, "left_semi")
        .join(d, dst_key, "left_semi")
        .select(
            node_id(src_label, src_key).alias("src"), node_id(dst_label, dst_key).alias("dst"),
            F.lit(edge_type).alias("type"), F.col(prop).alias(prop_name or prop),
        )
    )


def unresolved(
    candidates: DataFrame,
    definition: str,
    src_key: str,
    src_keys: DataFrame,
    dst_key: str,
    dst_keys: DataFrame,
    prop: str,
) -> DataFrame:
    """Candidates that failed, with which end failed ('src', 'dst' or 'both').

    Columns: definition, src_iddb, dst_iddb, property (as text), missing.
    """
    s = src_keys.select(F.col("iddb").alias(src_key), F.lit(True).alias("_src_ok"))
    d = dst_keys.select(F.col("iddb").alias(dst_key), F.lit(True).alias("_dst_ok"))
    flagged = candidates.join(s, src_key, "left").join(d, dst_key, "left")
    missing = (
        F.when(F.col("_src_ok").isNull() & F.col("_dst_ok").isNull(), F.lit("both"))
        .when(F.col("_src_ok").isNull(), F.lit("src"))
        .when(F.col("_dst_ok").isNull(), F.lit("dst"))
    )
    return flagged.filter(F.col("_src_ok").isNull() | F.col("_dst_ok").isNull()).select(
        F.lit(definition).alias("definition"), F.col(src_key).cast("bigint").alias("src_iddb"),
        F.col(dst_key).cast("bigint").alias("dst_iddb"), F.col(prop).cast("string").alias("property"),
        missing.alias("missing"),
    )


# Reference SQL (DuckDB dialect) for the edge tables.
EDGE_CTES = NODE_CTES + """,
membership_candidates AS (
  SELECT DISTINCT member_id, entity1_credit AS comment, group_id FROM member_links),
membership_edges AS (
  SELECT 'Artist:' || CAST(member_id AS VARCHAR) AS src, 'Band:' || CAST(group_id AS VARCHAR) AS dst,
         'PartOf' AS type, comment
  FROM membership_candidates
  WHERE member_id IN (SELECT iddb FROM artist_nodes) AND group_id IN (SELECT iddb FROM band_nodes)),
collab_candidates AS (
  WITH performers AS (SELECT DISTINCT artist_credit AS credit, artist FROM artist_credit_name),
       issued AS (SELECT DISTINCT artist_credit AS credit, id AS release_id FROM releases)
  SELECT artist, refcount, release_id FROM issued JOIN shared_credits USING (credit) JOIN performers USING (credit)),
artist_collaboration_edges AS (
  SELECT 'Artist:' || CAST(artist AS VARCHAR) AS src, 'Release:' || CAST(release_id AS VARCHAR) AS dst,
         'CollaborateTo' AS type, refcount
  FROM collab_candidates
  WHERE artist IN (SELECT iddb FROM artist_nodes) AND release_id IN (SELECT iddb FROM release_nodes)),
band_collaboration_edges AS (
  SELECT 'Band:' || CAST(artist AS VARCHAR) AS src, 'Release:' || CAST(release_id AS VARCHAR) AS dst,
         'CollaborateTo' AS type, refcount
  FROM collab_candidates
  WHERE artist IN (SELECT iddb FROM band_nodes) AND release_id IN (SELECT iddb FROM release_nodes)),
graph_vertices AS (
  SELECT id, label, iddb, name, sort_name, begin_date_year, type, gender, comment, style, annotations,
         CAST(NULL AS INTEGER) AS year, CAST(NULL AS VARCHAR) AS barcode,
         CAST(NULL AS VARCHAR) AS status, CAST(NULL AS VARCHAR) AS language FROM artist_nodes
  UNION ALL
  SELECT id, label, iddb, name, NULL, NULL, type, NULL, NULL, style, annotations, year, NULL, NULL, NULL
  FROM band_nodes
  UNION ALL
  SELECT id, label, iddb, name, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, barcode, status, language
  FROM release_nodes),
graph_edges AS (
  SELECT src, dst, type, comment, CAST(NULL AS INTEGER) AS refcount FROM membership_edges
  UNION ALL SELECT src, dst, type, NULL, refcount FROM artist_collaboration_edges
  UNION ALL SELECT src, dst, type, NULL, refcount FROM band_collaboration_edges)"""

MEMBERSHIP_EDGES_SQL = f"WITH {EDGE_CTES} SELECT * FROM membership_edges"
ARTIST_COLLABORATION_EDGES_SQL = f"WITH {EDGE_CTES} SELECT * FROM artist_collaboration_edges"
BAND_COLLABORATION_EDGES_SQL = f"WITH {EDGE_CTES} SELECT * FROM band_collaboration_edges"
GRAPH_VERTICES_SQL = f"WITH {EDGE_CTES} SELECT * FROM graph_vertices"
GRAPH_EDGES_SQL = f"WITH {EDGE_CTES} SELECT * FROM graph_edges"

UNRESOLVED_FLAGS_CTE = """flags AS (
  SELECT 'PartOf:Artist->Band' AS definition, member_id AS src_iddb, group_id AS dst_iddb,
         comment AS property,
         member_id IN (SELECT iddb FROM artist_nodes) AS s_ok,
         group_id IN (SELECT iddb FROM band_nodes) AS d_ok
  FROM membership_candidates
  UNION ALL
  SELECT 'CollaborateTo:Artist->Release', artist, release_id, CAST(refcount AS VARCHAR),
         artist IN (SELECT iddb FROM artist_nodes), release_id IN (SELECT iddb FROM release_nodes)
  FROM collab_candidates
  UNION ALL
  SELECT 'CollaborateTo:Band->Release', artist, release_id, CAST(refcount AS VARCHAR),
         artist IN (SELECT iddb FROM band_nodes), release_id IN (SELECT iddb FROM release_nodes)
  FROM collab_candidates)"""

UNRESOLVED_EDGES_SQL = f"""WITH {EDGE_CTES},
{UNRESOLVED_FLAGS_CTE}
SELECT definition, src_iddb, dst_iddb, property,
       CASE WHEN NOT s_ok AND NOT d_ok THEN 'both' WHEN NOT s_ok THEN 'src' ELSE 'dst' END AS missing
FROM flags WHERE NOT (s_ok AND d_ok)"""
