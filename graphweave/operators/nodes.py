"""Node tables of the music graph: Artist, Band and Release.

* Artist: performers of type 1 (person), 4 (character) or unknown type.
* Band: performers of type 2 (group), 5 (orchestra) or 6 (choir) that are the
  group end of at least one link from a known performer.
* Release: releases credited to more than one performer whose status and
  language are known.

Every node carries ``id`` (``"<Label>:<iddb>"``), ``label`` and its typed
properties. Artist and Band nodes get a ``style`` (their top popular tag) and
``annotations`` (their notes joined with ',').

``compat=True`` reproduces the rows the original loader produced: tied style
tags split a node into several rows, notes repeat once per tied tag row (and,
for bands, once per inbound link), and Release values sit under the property
names of the band definition. The default graph is built without it.

The ``*_keys`` functions give just the node keys. Edge resolution only needs
to know which ids are nodes, so it uses these narrow scans instead of the
full node tables with their tag and note joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphweave.functions.ids import node_id
from graphweave.operators.annotations import NOTES_CTE, joined_texts, note_lists
from graphweave.operators.links import MEMBER_LINKS_CTE, member_links
from graphweave.operators.tags import (
    POPULAR_TAGS_CTE,
    TOP_TAG_COMPAT_CTE,
    TOP_TAG_CTE,
    popular_tags,
    top_tag,
    top_tag_compat,
)
from graphweave.sources.catalog import Catalog

ARTIST_TYPES = (1, 4)  # person, character; unknown (NULL) type also counts
BAND_TYPES = (2, 5, 6)  # group, orchestra, choir

ARTIST_COLUMNS = [
    "id", "label", "iddb", "name", "sort_name", "begin_date_year", "type", "gender",
    "comment", "style", "annotations",
]
BAND_COLUMNS = ["id", "label", "iddb", "name", "type", "year", "style", "annotations"]
RELEASE_COLUMNS = ["id", "label", "iddb", "name", "barcode", "status", "language"]
RELEASE_COMPAT_COLUMNS = ["id", "label", "iddb", "name", "type", "year", "style", "annotations"]


def _is_artist_type(type_col="type"):
    return F.col(type_col).isin(*ARTIST_TYPES) | F.col(type_col).isNull()


def first_artists(cat: Catalog, limit: int) -> DataFrame:
    """Artist nodes of the ``limit`` smallest ids; styles and notes are looked up for these alone."""
    first = cat.artist.filter(_is_artist_type()).orderBy("id").limit(limit)
    return artist_nodes(cat.replace(artist=first)).orderBy("iddb").limit(limit)


def artist_node_keys(cat: Catalog) -> DataFrame:
    """``iddb`` of every Artist node."""
    return cat.artist.filter(_is_artist_type()).select(F.col("id").alias("iddb"))


def linked_group_keys(cat: Catalog) -> DataFrame:
    """Distinct ids that are the group end of a link from a known performer."""
    members = cat.artist.select(F.col("id").alias("entity0"))
    return (
        cat.l_artist_artist.select("entity0", "entity1")
        .join(members, "entity0", "left_semi")
        .select(F.col("entity1").alias("iddb"))
        .distinct()
    )


def band_node_keys(cat: Catalog) -> DataFrame:
    """``iddb`` of every Band node."""
    return (
        cat.artist.filter(F.col("type").isin(*BAND_TYPES))
        .select(F.col("id").alias("iddb"))
        .join(linked_group_keys(cat), "iddb", "left_semi")
    )


def _qualifying_releases(cat: Catalog) -> DataFrame:
    multi = cat.artist_credit.filter(F.col("artist_count") > 1).select(
        F.col("id").alias("artist_credit")
    )
    status = cat.release_status.select(F.col("id").alias("status"), F.col("name").alias("status_name"))
    language = cat.languages.select(
        F.col("id").alias("language"), F.col("name").alias("language_name")
    )
    return (
        cat.releases.join(multi, "artist_credit", "left_semi")
        .join(status, "status")
        .join(language, "language")
    )


def release_node_keys(cat: Catalog) -> DataFrame:
    """``iddb`` of every Release node."""
    return _qualifying_releases(cat).select(F.col("id").alias("iddb"))


def _styles(cat: Catalog, compat: bool) -> DataFrame:
    tags = popular_tags(cat.artist, cat.artist_tag, cat.tag)
    if not compat:
        return top_tag(tags).select(F.col("artist_id").alias("iddb"), F.col("tag_name").alias("style"))
    return (
        top_tag_compat(tags)
        .groupBy(F.col("artist_id").alias("iddb"), F.col("tag_name").alias("style"))
        .agg(F.count(F.lit(1)).alias("tie_rows"))
    )


def _notes(cat: Catalog) -> DataFrame:
    return note_lists(cat.artist_annotation, cat.annotation).withColumnRenamed("artist_id", "iddb")


def artist_nodes(cat: Catalog, compat: bool = False) -> DataFrame:
    """Artist nodes; one row per qualifying performer (several in ``compat`` mode)."""
    performers = cat.artist.filter(_is_artist_type()).withColumnRenamed("id", "iddb")
    joined = performers.join(_styles(cat, compat), "iddb", "left").join(_notes(cat), "iddb", "left")
    repeat = F.coalesce(F.col("tie_rows"), F.lit(1)).cast("int") if compat else None
    return joined.select(
        node_id("Artist", "iddb").alias("id"), F.lit("Artist").alias("label"), "iddb", "name",
        "sort_name", "begin_date_year", "type", "gender", "comment", "style",
        joined_texts(F.col("texts"), repeat).alias("annotations"),
    )


def band_nodes(cat: Catalog, compat: bool = False) -> DataFrame:
    """Band nodes; one row per band (several in ``compat`` mode)."""
    groups = (
        cat.artist.filter(F.col("type").isin(*BAND_TYPES))
        .withColumnRenamed("id", "iddb")
        .join(linked_group_keys(cat), "iddb", "left_semi")
    )
    joined = groups.join(_styles(cat, compat), "iddb", "left").join(_notes(cat), "iddb", "left")
    repeat = None
    if compat:
        inbound = (
            member_links(cat.artist, cat.l_artist_artist)
            .groupBy(F.col("group_id").alias("iddb"))
            .agg(F.count(F.lit(1)).alias("inbound"))
        )
        joined = joined.join(inbound, "iddb", "left")
        repeat = (F.coalesce(F.col("tie_rows"), F.lit(1)) * F.col("inbound")).cast("int")
    return joined.select(
        node_id("Band", "iddb").alias("id"), F.lit("Band").alias("label"), "iddb", "name", "type",
        F.col("begin_date_year").alias("year"), "style",
        joined_texts(F.col("texts"), repeat).alias("annotations"),
    )


def release_nodes(cat: Catalog, compat: bool = False) -> DataFrame:
    """Release nodes: multi-performer releases with a known status and language."""
    rel = _qualifying_releases(cat)
    base = [node_id("Release", "id").alias("id"), F.lit("Release").alias("label"),
            F.col("id").alias("iddb"), "name"]
    if compat:
        return rel.select(
            *base, F.col("barcode").alias("type"), F.col("status_name").alias("year"),
            F.col("language_name").alias("style"), F.lit(None).cast("string").alias("annotations"),
        )
    return rel.select(
        *base, "barcode", F.col("status_name").alias("status"),
        F.col("language_name").alias("language"),
    )


# Reference SQL (DuckDB dialect) for the node tables.
ARTIST_NODES_CTE = """artist_nodes AS (
  SELECT 'Artist:' || CAST(a.id AS VARCHAR) AS id, 'Artist' AS label, a.id AS iddb, a.name,
         a.sort_name, a.begin_date_year, a.type, a.gender, a.comment, tt.tag_name AS style,
         n.annotations
  FROM artist a LEFT JOIN top_tag tt ON tt.artist_id = a.id LEFT JOIN notes n ON n.artist_id = a.id
  WHERE a.type IN (1, 4) OR a.type IS NULL)"""

BAND_NODES_CTE = """band_nodes AS (
  SELECT 'Band:' || CAST(a.id AS VARCHAR) AS id, 'Band' AS label, a.id AS iddb, a.name, a.type,
         a.begin_date_year AS year, tt.tag_name AS style, n.annotations
  FROM artist a LEFT JOIN top_tag tt ON tt.artist_id = a.id LEFT JOIN notes n ON n.artist_id = a.id
  WHERE a.type IN (2, 5, 6) AND a.id IN (SELECT group_id FROM member_links))"""

RELEASE_NODES_CTE = """shared_credits AS (
  SELECT DISTINCT id AS credit, ref_count AS refcount FROM artist_credit WHERE artist_count > 1),
release_nodes AS (
  SELECT 'Release:' || CAST(id AS VARCHAR) AS id, 'Release' AS label, id AS iddb, name, barcode,
         (SELECT any_value(s.name) FROM release_status s WHERE s.id = releases.status) AS status,
         (SELECT any_value(s.name) FROM languages s WHERE s.id = releases.language) AS language
  FROM releases
  WHERE artist_credit IN (SELECT credit FROM shared_credits)
    AND status IN (SELECT id FROM release_status) AND language IN (SELECT id FROM languages))"""

NODE_CTES = ",\n".join(
    [POPULAR_TAGS_CTE, TOP_TAG_CTE, NOTES_CTE, MEMBER_LINKS_CTE, ARTIST_NODES_CTE,
     BAND_NODES_CTE, RELEASE_NODES_CTE]
)

ARTIST_NODES_SQL = f"WITH {NODE_CTES} SELECT * FROM artist_nodes"
BAND_NODES_SQL = f"WITH {NODE_CTES} SELECT * FROM band_nodes"
RELEASE_NODES_SQL = f"WITH {RELEASE_NODES_CTE} SELECT * FROM release_nodes"
RELEASE_NODES_COMPAT_SQL = f"""WITH {RELEASE_NODES_CTE}
SELECT id, label, iddb, name, barcode AS type, status AS year, language AS style,
       CAST(NULL AS VARCHAR) AS annotations FROM release_nodes"""

# Compat node rows: notes repeat per tied tag row (and per inbound link for
# bands). Items are listed in sorted order, so the text is deterministic.
_COMPAT_CTES = f"""{POPULAR_TAGS_CTE}, {TOP_TAG_COMPAT_CTE}, {MEMBER_LINKS_CTE},
tie AS (SELECT artist_id, tag_name, count(*) AS k FROM top_tag_compat GROUP BY artist_id, tag_name),
note_items AS (SELECT aa.artist AS artist_id, n.text FROM artist_annotation aa
               JOIN annotation n ON n.id = aa.annotation WHERE n.text IS NOT NULL),
inbound AS (SELECT group_id, count(*) AS l FROM member_links GROUP BY group_id)"""

ARTIST_NODES_COMPAT_SQL = f"""WITH {_COMPAT_CTES},
base AS (SELECT a.*, t.tag_name AS style, coalesce(t.k, 1) AS rep
         FROM artist a LEFT JOIN tie t ON t.artist_id = a.id
         WHERE a.type IN (1, 4) OR a.type IS NULL)
SELECT 'Artist:' || CAST(b.id AS VARCHAR) AS id, 'Artist' AS label, b.id AS iddb, b.name, b.sort_name,
       b.begin_date_year, b.type, b.gender, b.comment, b.style,
       (SELECT string_agg(ni.text, ',' ORDER BY ni.text)
        FROM note_items ni, range(b.rep) r WHERE ni.artist_id = b.id) AS annotations
FROM base b"""

BAND_NODES_COMPAT_SQL = f"""WITH {_COMPAT_CTES},
base AS (SELECT a.*, t.tag_name AS style, coalesce(t.k, 1) * i.l AS rep
         FROM artist a JOIN inbound i ON i.group_id = a.id LEFT JOIN tie t ON t.artist_id = a.id
         WHERE a.type IN (2, 5, 6))
SELECT 'Band:' || CAST(b.id AS VARCHAR) AS id, 'Band' AS label, b.id AS iddb, b.name, b.type,
       b.begin_date_year AS year, b.style,
       (SELECT string_agg(ni.text, ',' ORDER BY ni.text)
        FROM note_items ni, range(b.rep) r WHERE ni.artist_id = b.id) AS annotations
FROM base b"""
