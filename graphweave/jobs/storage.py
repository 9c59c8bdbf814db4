"""Jobs that build, store, index, export and delete stored graphs.

Every job writes under a new folder of the session's shared work location,
so reruns never collide and nothing is removed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from graphweave.jobs.common import catalog as _cat
from graphweave.operators import annotations as notes_ops
from graphweave.operators import edges as edge_ops
from graphweave.operators import links as link_ops
from graphweave.operators import nodes as node_ops
from graphweave.operators import tags as tag_ops
from graphweave.plans import maintenance, music, spec, store, versions
from graphweave.plans.graph import Graph
from graphweave.plans.report import report_from_tables
from graphweave.session import work_dir
from graphweave.sources.catalog import Catalog, read_track_feed
from graphweave.sources.sql import sql_source as _sql_source
from graphweave.operators.edges import (
    EDGE_CTES,
    GRAPH_VERTICES_SQL,
    UNRESOLVED_FLAGS_CTE,
)

# The default graph written as a spec over the catalogue tables and the helper
# views that ``register_catalogue_views`` makes from the library's operators.
MUSIC_SPEC = {
    "nodes": [
        {
            "label": "Artist",
            "sql": """SELECT a.id, a.name, a.sort_name, a.begin_date_year, a.type, a.gender, a.comment,
                             t.tag_name, n.annotations
                      FROM artist a LEFT JOIN top_tag t ON t.artist_id = a.id
                      LEFT JOIN artist_notes n ON n.artist_id = a.id
                      WHERE a.type IN (1, 4) OR a.type IS NULL""",
            "metadata": ["iddb", "name", "sort_name", "begin_date_year", "type", "gender", "comment",
                         "style", "annotations"],
        },
        {
            "label": "Band",
            "sql": """SELECT a.id, a.name, a.type, a.begin_date_year, t.tag_name, n.annotations
                      FROM artist a LEFT JOIN top_tag t ON t.artist_id = a.id
                      LEFT JOIN artist_notes n ON n.artist_id = a.id
                      WHERE a.type IN (2, 5, 6) AND a.id IN (SELECT group_id FROM member_links)""",
            "metadata": ["iddb", "name", "type", "year", "style", "annotations"],
        },
        {
            "label": "Release",
            "sql": "SELECT iddb AS id, name, barcode, status, language FROM shared_releases",
            "metadata": ["iddb", "name", "barcode", "status", "language"],
        },
    ],
    "relations": [
        {
            "label": "PartOf",
            "sql": "SELECT DISTINCT member_id, entity1_credit, group_id FROM member_links",
            "srcNode": "Artist", "srcField": "iddb", "dstNode": "Band", "dstField": "iddb",
            "property": "comment",
        },
        {
            "label": "CollaborateTo",
            "sql": "SELECT artist, refcount, release_id FROM release_performers",
            "srcNode": "Artist", "srcField": "iddb", "dstNode": "Release", "dstField": "iddb",
            "property": "refcount",
        },
        {
            "label": "CollaborateTo",
            "sql": "SELECT artist, refcount, release_id FROM release_performers",
            "srcNode": "Band", "srcField": "iddb", "dstNode": "Release", "dstField": "iddb",
            "property": "refcount",
        },
    ],
}


def register_catalogue_views(cat: Catalog) -> None:
    """Catalogue tables plus views of links, styles, notes, multi-performer releases and their performers."""
    cat.register_views()
    link_ops.member_links(cat.artist, cat.l_artist_artist).createOrReplaceTempView("member_links")
    tags = tag_ops.popular_tags(cat.artist, cat.artist_tag, cat.tag)
    tag_ops.top_tag(tags).createOrReplaceTempView("top_tag")
    notes_ops.concat_annotations(cat.artist, cat.artist_annotation, cat.annotation).createOrReplaceTempView(
        "artist_notes"
    )
    node_ops.release_nodes(cat).createOrReplaceTempView("shared_releases")
    edge_ops.collaboration_candidates(cat).createOrReplaceTempView("release_performers")


def _report(g: Graph) -> DataFrame:
    return report_from_tables(g.nodes, g.edges_by_definition, g.candidates_dropped)


def build_music_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Build and store the default graph; report rows and dropped candidates."""
    return _report(music.store_music_graph(_cat(spark, folder), work_dir(spark, "build_music_graph")))


def build_band_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Build and store the earlier PART/COLAB graph variant."""
    return _report(music.store_music_graph(_cat(spark, folder), work_dir(spark, "build_band_graph"),
                                           variant=music.band_graph))


def build_graph_from_spec(spark: SparkSession, folder: str) -> DataFrame:
    """Build and store the graph described by the SQL spec ``MUSIC_SPEC``."""
    register_catalogue_views(_cat(spark, folder))
    root = work_dir(spark, "build_graph_from_spec")
    spec.import_graph(spark, MUSIC_SPEC, root)
    return store.stored_report(spark, root)


def import_from_database(spark: SparkSession, folder: str, source: spec.SqlSource | None = None) -> DataFrame:
    """Store the graph of ``MUSIC_SPEC`` from a source of SQL rows; report fetched and stored rows.

    ``source`` may read from a database, with ``graphweave.sources.sql.jdbc_source``; without one
    the tables in ``folder`` answer.
    """
    if source is None:
        register_catalogue_views(_cat(spark, folder))
    return spec.import_graph(spark, MUSIC_SPEC, work_dir(spark, "import_from_database"), source)


def add_tracks_to_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Add the outside catalogue's tracks to the stored default graph; return them with their performers."""
    _, root = _stored_default_graph(spark, folder, "add_tracks_to_graph")
    return versions.track_performers(versions.add_tracks(spark, root, read_track_feed(spark, folder)))


def sql_source(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of one SQL definition (the Release nodes) over the registered catalogue."""
    cat = _cat(spark, folder)
    register_catalogue_views(cat)
    return _sql_source(spark, MUSIC_SPEC["nodes"][2]["sql"])


def _stored_default_graph(spark: SparkSession, folder: str, job: str) -> tuple[Graph, str]:
    root = work_dir(spark, job)
    return music.store_music_graph(_cat(spark, folder), root), root


def index_graph_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Store all vertices as a table bucketed and sorted by id; return it."""
    g = music.music_graph(_cat(spark, folder))
    root = work_dir(spark, "index_graph_keys")
    table = "graphweave_vertices_" + root.rsplit("/", 1)[-1]
    return store.write_keyed(g.vertices(), table, f"{root}/vertices", "id")


def export_graph_batches(spark: SparkSession, folder: str, sink: maintenance.Sink | None = None) -> DataFrame:
    """Deliver every stored node and edge in batches to ``sink``, called on the executors; report each batch.

    A batch is sent again if its task is; without a sink, batches are written as files, each once.
    """
    g, root = _stored_default_graph(spark, folder, "export_graph_batches")
    tables = [(df, label, maintenance.NODE_BATCH) for label, df in g.nodes.items()]
    tables += [(df, d.name, maintenance.EDGE_BATCH) for d, df in g.edges_by_definition.items()]
    if sink is None:
        return reduce(DataFrame.unionAll, [maintenance.export_files(df, name, f"{root}/_exported", size) for df, name, size in tables])
    sent = reduce(DataFrame.unionAll, [maintenance.export_batches(df, name, sink, size) for df, name, size in tables])
    sent.write.parquet(f"{root}/_sent")  # delivers, once
    return spark.read.schema(sent.schema).parquet(f"{root}/_sent")


def detach_delete(spark: SparkSession, folder: str) -> DataFrame:
    """Delete the 100000 smallest-id vertices and their edges; store the rest as a new version."""
    g, root = _stored_default_graph(spark, folder, "detach_delete")
    remaining, _ = maintenance.detach_delete(g, maintenance.DELETE_LIMIT)
    after = store.store_graph(remaining, root, mode="overwrite")
    return maintenance.delete_summary(g, after)


def wipe_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Empty a stored graph in rounds of 100000 vertices; report every round."""
    g, root = _stored_default_graph(spark, folder, "wipe_graph")
    rounds = maintenance.wipe_rounds(g, f"{root}/_ranked", maintenance.DELETE_LIMIT)
    rounds.write.parquet(f"{root}/_rounds")
    store.wipe(spark, root)
    return spark.read.parquet(f"{root}/_rounds")



# Reference SQL (DuckDB dialect) for the reports of the jobs above.
LOAD_REPORT_SQL = f"""WITH {EDGE_CTES},
{UNRESOLVED_FLAGS_CTE},
counts AS (
  SELECT 'node' AS kind, 'Artist' AS name, count(*) AS rows FROM artist_nodes
  UNION ALL SELECT 'node', 'Band', count(*) FROM band_nodes
  UNION ALL SELECT 'node', 'Release', count(*) FROM release_nodes
  UNION ALL SELECT 'edge', 'PartOf:Artist->Band', count(*) FROM membership_edges
  UNION ALL SELECT 'edge', 'CollaborateTo:Artist->Release', count(*) FROM artist_collaboration_edges
  UNION ALL SELECT 'edge', 'CollaborateTo:Band->Release', count(*) FROM band_collaboration_edges),
failed AS (SELECT definition, count(*) AS n FROM flags WHERE NOT (s_ok AND d_ok) GROUP BY definition)
SELECT c.kind, c.name, c.rows, coalesce(f.n, 0) AS unresolved
FROM counts c LEFT JOIN failed f ON f.definition = c.name"""

BUILD_BAND_GRAPH_SQL = f"""WITH {EDGE_CTES},
{UNRESOLVED_FLAGS_CTE},
counts AS (
  SELECT 'node' AS kind, 'Artist' AS name, count(*) AS rows FROM artist_nodes
  UNION ALL SELECT 'node', 'Band', count(*) FROM band_nodes
  UNION ALL SELECT 'node', 'Release', count(*) FROM release_nodes
  UNION ALL SELECT 'edge', 'PART:Artist->Band', count(*) FROM membership_edges
  UNION ALL SELECT 'edge', 'COLAB:Band->Release', count(*) FROM band_collaboration_edges),
failed AS (
  SELECT CASE definition WHEN 'PartOf:Artist->Band' THEN 'PART:Artist->Band'
                         ELSE 'COLAB:Band->Release' END AS definition, count(*) AS n
  FROM flags WHERE NOT (s_ok AND d_ok)
    AND definition IN ('PartOf:Artist->Band', 'CollaborateTo:Band->Release') GROUP BY 1)
SELECT c.kind, c.name, c.rows, coalesce(f.n, 0) AS unresolved
FROM counts c LEFT JOIN failed f ON f.definition = c.name"""

DETACH_DELETE_SQL = f"""WITH {EDGE_CTES},
doomed AS (SELECT id FROM graph_vertices ORDER BY id LIMIT 100000)
SELECT (SELECT count(*) FROM doomed) AS deleted_nodes,
       (SELECT count(*) FROM graph_vertices WHERE id NOT IN (SELECT id FROM doomed)) AS remaining_nodes,
       (SELECT count(*) FROM graph_edges
        WHERE src NOT IN (SELECT id FROM doomed) AND dst NOT IN (SELECT id FROM doomed)) AS remaining_edges"""

WIPE_GRAPH_SQL = f"""WITH {EDGE_CTES},
ranked AS (SELECT id, CAST(floor((row_number() OVER (ORDER BY id) - 1) / 100000) + 1 AS INTEGER) AS round
           FROM graph_vertices),
edge_round AS (SELECT least(s.round, d.round) AS round FROM graph_edges e
               JOIN ranked s ON s.id = e.src JOIN ranked d ON d.id = e.dst),
per AS (SELECT round, count(*) AS deleted_nodes FROM ranked GROUP BY round)
SELECT p.round, p.deleted_nodes,
       (SELECT count(*) FROM edge_round er WHERE er.round > p.round) AS remaining_edges
FROM per p"""

EXPORT_GRAPH_BATCHES_SQL = f"""WITH {EDGE_CTES},
sizes AS (
  SELECT 'Artist' AS name, count(*) AS n, 20000 AS size FROM artist_nodes
  UNION ALL SELECT 'Band', count(*), 20000 FROM band_nodes
  UNION ALL SELECT 'Release', count(*), 20000 FROM release_nodes
  UNION ALL SELECT 'PartOf:Artist->Band', count(*), 2000 FROM membership_edges
  UNION ALL SELECT 'CollaborateTo:Artist->Release', count(*), 2000 FROM artist_collaboration_edges
  UNION ALL SELECT 'CollaborateTo:Band->Release', count(*), 2000 FROM band_collaboration_edges)
SELECT s.name, CAST(b.range AS INTEGER) AS batch, CAST(least(s.size, s.n - b.range * s.size) AS INTEGER) AS rows
FROM sizes s, LATERAL (SELECT range FROM range(CAST(ceil(s.n / s.size) AS BIGINT))) b"""

IMPORT_FROM_DATABASE_SQL = f"""WITH {EDGE_CTES},
{UNRESOLVED_FLAGS_CTE},
fetched AS (SELECT definition, count(*) AS n FROM flags GROUP BY definition),
stored AS (
  SELECT 1 AS position, 'node' AS kind, 'Artist' AS name, count(*) AS rows FROM artist_nodes
  UNION ALL SELECT 2, 'node', 'Band', count(*) FROM band_nodes
  UNION ALL SELECT 3, 'node', 'Release', count(*) FROM release_nodes
  UNION ALL SELECT 4, 'edge', 'PartOf:Artist->Band', count(*) FROM membership_edges
  UNION ALL SELECT 5, 'edge', 'CollaborateTo:Artist->Release', count(*) FROM artist_collaboration_edges
  UNION ALL SELECT 6, 'edge', 'CollaborateTo:Band->Release', count(*) FROM band_collaboration_edges)
SELECT s.position, s.kind, s.name, CASE WHEN s.kind = 'node' THEN s.rows ELSE coalesce(f.n, 0) END AS fetched, s.rows AS stored
FROM stored s LEFT JOIN fetched f ON f.definition = s.name"""

ADD_TRACKS_TO_GRAPH_SQL = f"""WITH {EDGE_CTES},
credits AS (SELECT DISTINCT track_id, artist FROM r_track_artist WHERE track_id IS NOT NULL),
performers AS (SELECT iddb, id FROM artist_nodes UNION ALL SELECT iddb, id FROM band_nodes)
SELECT 'Track:' || c.track_id AS id, c.track_id, count(*) AS credited,
       coalesce(list_sort(list(p.id) FILTER (WHERE p.id IS NOT NULL)), []) AS performers
FROM credits c LEFT JOIN performers p ON p.iddb = c.artist GROUP BY c.track_id HAVING count(*) > 1"""

INDEX_GRAPH_KEYS_SQL = GRAPH_VERTICES_SQL
