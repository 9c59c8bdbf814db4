"""Performer notes joined into one text.

Notes reach a performer through the ``artist_annotation`` bridge. Their texts
are joined with ',' in binary (code point) order, so the result does not
depend on how rows were partitioned. NULL texts are skipped; a performer with
no text left gets NULL, not ''.

The notes are aggregated per performer before they meet the performer table,
so the wide text column is shuffled once, keyed by performer, and the large
``artist`` table is never fanned out by its notes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def note_lists(artist_annotation: DataFrame, annotation: DataFrame) -> DataFrame:
    """Per performer with at least one non-NULL note text: artist_id, texts (sorted)."""
    texts = annotation.filter(F.col("text").isNotNull()).select(
        F.col("id").alias("annotation"), "text"
    )
    return (
        artist_annotation.select(F.col("artist").alias("artist_id"), "annotation")
        .join(texts, "annotation")
        .groupBy("artist_id")
        .agg(F.array_sort(F.collect_list("text")).alias("texts"))
    )


def joined_texts(texts: Column, repeat: Column | None = None) -> Column:
    """',' join of a sorted text array, each item ``repeat`` times; NULL when empty."""
    items = texts if repeat is None else F.array_sort(F.flatten(F.array_repeat(texts, repeat)))
    return F.when(F.size(items) > 0, F.array_join(items, ","))


def concat_annotations(
    artist: DataFrame, artist_annotation: DataFrame, annotation: DataFrame
) -> DataFrame:
    """One row per performer: artist_id, annotations (NULL when it has no text)."""
    notes = note_lists(artist_annotation, annotation)
    return (
        artist.select(F.col("id").alias("artist_id"))
        .join(notes, "artist_id", "left")
        .select("artist_id", joined_texts(F.col("texts")).alias("annotations"))
    )


# Reference SQL (DuckDB dialect).
NOTES_CTE = """notes AS (
  SELECT aa.artist AS artist_id, string_agg(n.text, ',' ORDER BY n.text) AS annotations
  FROM artist_annotation aa JOIN annotation n ON n.id = aa.annotation
  WHERE n.text IS NOT NULL GROUP BY aa.artist)"""

CONCAT_ANNOTATIONS_SQL = f"""WITH {NOTES_CTE}
SELECT a.id AS artist_id, n.annotations FROM artist a LEFT JOIN notes n ON n.artist_id = a.id"""
