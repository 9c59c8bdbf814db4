"""The track-credit feed: counts, estimates, rankings and coverage.

The feed (``r_track_artist``) is the largest table and one performer holds a
large share of its rows. Every per-performer figure is therefore a
partially aggregated ``groupBy``: exact distinct counts first de-duplicate
(performer, track) pairs, which spreads a hot performer's rows over many
tasks by track, before the per-performer count. Estimates use HyperLogLog
sketches, which merge per partition and never hold a group's values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from graphweave.operators.pairs import co_member_pairs

# log2 of the number of HyperLogLog buckets; five standard deviations stay inside
# a 5% error bound. Sketches of few values stay small.
SKETCH_LG_K = 14


def count_rows(feed: DataFrame) -> DataFrame:
    """One row: rows, all of them (repeats and NULL track ids included)."""
    return feed.agg(F.count(F.lit(1)).alias("rows"))


def count_distinct_tracks(feed: DataFrame) -> DataFrame:
    """One row: tracks, the exact number of distinct non-NULL track ids."""
    return feed.agg(F.count_distinct("track_id").alias("tracks"))


def approx_distinct_tracks(feed: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """One row: tracks, a HyperLogLog estimate of the distinct track ids."""
    sketch = F.hll_sketch_agg(F.col("track_id"), lg_k)
    return feed.agg(F.hll_sketch_estimate(sketch).cast("double").alias("tracks"))


def approx_tracks_per_artist(feed: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Per performer in the feed: an estimate of its distinct tracks (0 if none)."""
    sketch = F.hll_sketch_agg(F.col("track_id"), lg_k)
    return feed.groupBy("artist").agg(
        F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("double").alias("tracks")
    )


def distinct_tracks_per_artist(feed: DataFrame) -> DataFrame:
    """Per performer in the feed: exact distinct non-NULL track ids."""
    return feed.groupBy("artist").agg(F.count_distinct("track_id").alias("tracks"))


def top_track_artists(feed: DataFrame, artist: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` performers on most distinct tracks: rank, artist, name, tracks."""
    top = distinct_tracks_per_artist(feed).orderBy(F.col("tracks").desc(), F.col("artist").asc()).limit(k)
    names = artist.select(F.col("id").alias("artist"), "name")
    # The window runs over at most k rows, after the top-k has been taken.
    rank = F.row_number().over(Window.orderBy(F.col("tracks").desc(), F.col("artist").asc()))
    return top.join(names, "artist", "left").select(rank.alias("rank"), "artist", "name", "tracks")


def track_co_performers(feed: DataFrame) -> DataFrame:
    """Pairs of performers on a common track: artist_a < artist_b, tracks.

    Tracks credited to very many performers are split into tiles, see
    ``operators.pairs``.
    """
    return co_member_pairs(feed, "track_id", "artist", "artist_a", "artist_b", "tracks")


def track_credit_coverage(feed: DataFrame, performer_labels: DataFrame) -> DataFrame:
    """Feed rows and distinct tracks by what the performer became in the graph.

    ``performer_labels`` has one row per performer id: ``artist`` and
    ``target`` ('Artist', 'Band' or 'unlabelled'). Performers without a row
    are 'missing'.
    """
    tagged = feed.join(performer_labels, "artist", "left").select(
        F.coalesce("target", F.lit("missing")).alias("target"), "track_id"
    )
    return tagged.groupBy("target").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("track_id").alias("tracks")
    )


# Reference SQL (DuckDB dialect).
COUNT_TRACK_ROWS_SQL = "SELECT count(*) AS rows FROM r_track_artist"
COUNT_DISTINCT_TRACKS_SQL = "SELECT count(DISTINCT track_id) AS tracks FROM r_track_artist"
TOP_TRACK_ARTISTS_SQL = """WITH per AS (
  SELECT artist, count(DISTINCT track_id) AS tracks FROM r_track_artist GROUP BY artist)
SELECT CAST(row_number() OVER (ORDER BY tracks DESC, artist) AS INTEGER) AS rank, p.artist, a.name,
       p.tracks
FROM per p LEFT JOIN artist a ON a.id = p.artist ORDER BY tracks DESC, artist LIMIT 10"""
TRACK_CO_PERFORMERS_SQL = """WITH c AS (
  SELECT DISTINCT track_id, artist FROM r_track_artist WHERE track_id IS NOT NULL)
SELECT x.artist AS artist_a, y.artist AS artist_b, count(*) AS tracks
FROM c x JOIN c y ON x.track_id = y.track_id AND x.artist < y.artist GROUP BY 1, 2"""
