"""Credits for tracks of an outside catalogue.

A credit fits a track if both have exactly the same performers. Tracks and credits are therefore each
reduced to their sorted set of performers and meet on it; sets that no credit has get a new one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphweave.functions.indexing import with_row_index
from graphweave.plans.paths import _store
from graphweave.sources.catalog import Catalog

#: Name and joining text of performers in a new credit.
UNNAMED = "[unknown]"
JOINED_BY = " & "


def _performer_sets(rows: DataFrame, key: str) -> DataFrame:
    return rows.groupBy(key).agg(F.array_sort(F.collect_set("artist")).alias("performers"))


def credit_tracks(cat: Catalog, feed: DataFrame, folder: str) -> tuple[DataFrame, Catalog]:
    """Give every track of ``feed`` a credit; return the tracks and the catalogue with the new credits.

    The tracks have track_id, performers, artist_credit (the smallest fitting one of ``cat``, else
    NULL) and releases (rows that carry any fitting credit). Below ``folder`` are stored:
    ``artist_credit`` and ``artist_credit_name`` (the new credits only) and ``track_credits``
    (track_id, artist_credit, new ones included). Performers are named as in their other credits.
    """
    tracks = _performer_sets(feed.filter("track_id is not null"), "track_id")
    used = cat.releases.groupBy("artist_credit").agg(F.count(F.lit(1)).alias("releases"))
    names = cat.artist_credit_name.join(cat.artist_credit.select(F.col("id").alias("artist_credit")), "artist_credit", "left_semi")
    known = (_performer_sets(names, "artist_credit").join(used, "artist_credit", "left").groupBy("performers")
             .agg(F.min("artist_credit").alias("artist_credit"), F.sum("releases").alias("releases")))
    fitted = _store(tracks.join(known, "performers", "left").select(
        "track_id", "performers", "artist_credit", F.coalesce("releases", F.lit(0)).cast("long").alias("releases")), f"{folder}/tracks")

    lacking = fitted.filter("artist_credit is null and size(performers) > 0").groupBy("performers").agg(F.count(F.lit(1)).alias("tracks"))
    # Names may stand under credits that have no row of their own; those ids stay free of new credits too.
    ids = cat.artist_credit.select("id").unionAll(cat.artist_credit_name.select("artist_credit"))
    last = ids.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    new = with_row_index(_store(lacking, f"{folder}/lacking"), "n").select((F.col("n") + last + 1).alias("artist_credit"), "performers", "tracks")
    new = _store(new, f"{folder}/new_credits")

    called = cat.artist_credit_name.groupBy("artist").agg(F.min("name").alias("name"))
    phrase = F.when(F.col("position") < F.size("performers") - 1, JOINED_BY).otherwise("").alias("join_phrase")
    placed = new.select("*", F.posexplode("performers").alias("position", "artist")).join(called, "artist", "left")
    new_names = _store(placed.select("artist_credit", "position", "artist", F.coalesce("name", F.lit(UNNAMED)).alias("name"), phrase),
                       f"{folder}/artist_credit_name")
    text = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("position", "name", "join_phrase"))),
                                    lambda x: F.concat(x["name"], x["join_phrase"])), "").alias("name")
    new_credits = _store(new_names.groupBy("artist_credit").agg(text).join(new, "artist_credit").select(
        F.col("artist_credit").alias("id"), "name", F.size("performers").alias("artist_count"),
        F.col("tracks").cast("int").alias("ref_count")), f"{folder}/artist_credit")
    given = new.select("performers", F.col("artist_credit").alias("new_credit"))
    fitted.join(given, "performers", "left").select("track_id", F.coalesce("artist_credit", "new_credit").alias("artist_credit")).write.parquet(
        f"{folder}/track_credits")
    return fitted, cat.replace(artist_credit=cat.artist_credit.unionByName(new_credits),
                               artist_credit_name=cat.artist_credit_name.unionByName(new_names))


# Reference SQL (DuckDB dialect).
CREDIT_TRACKS_SQL = """WITH t AS (
  SELECT track_id, list_sort(list(DISTINCT artist)) AS performers FROM r_track_artist WHERE track_id IS NOT NULL GROUP BY 1),
c AS (
  SELECT n.artist_credit, list_sort(list(DISTINCT n.artist)) AS performers
  FROM artist_credit_name n WHERE n.artist_credit IN (SELECT id FROM artist_credit) GROUP BY 1)
SELECT t.track_id, t.performers, min(c.artist_credit) AS artist_credit, count(r.id) AS releases
FROM t LEFT JOIN c ON c.performers = t.performers LEFT JOIN releases r ON r.artist_credit = c.artist_credit
GROUP BY t.track_id, t.performers"""
