"""Jobs over the track-credit feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphweave.jobs.common import catalog as _cat
from graphweave.operators import tracks as track_ops
from graphweave.operators.edges import EDGE_CTES
from graphweave.operators.nodes import artist_node_keys, band_node_keys
from graphweave.plans import feed
from graphweave.plans.credits import credit_tracks
from graphweave.session import work_dir
from graphweave.sources.catalog import read_track_feed


def _feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_track_feed(spark, folder)


def count_track_rows(spark: SparkSession, folder: str) -> DataFrame:
    """All rows of the feed."""
    return track_ops.count_rows(_feed(spark, folder))


def count_distinct_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct track ids of the feed."""
    return track_ops.count_distinct_tracks(_feed(spark, folder))


def approx_distinct_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch estimate of the distinct track ids."""
    return track_ops.approx_distinct_tracks(_feed(spark, folder))


def approx_tracks_per_artist(spark: SparkSession, folder: str) -> DataFrame:
    """Per performer, an estimate of its distinct tracks."""
    return track_ops.approx_tracks_per_artist(_feed(spark, folder))


def top_track_artists(spark: SparkSession, folder: str) -> DataFrame:
    """The ten performers on the most distinct tracks."""
    return track_ops.top_track_artists(_feed(spark, folder), _cat(spark, folder).artist, 10)


def track_co_performers(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of performers credited on the same tracks."""
    return track_ops.track_co_performers(_feed(spark, folder))


def performer_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Per performer id: 'Artist', 'Band' or 'unlabelled' by what it became in the graph."""
    cat = _cat(spark, folder)
    a = artist_node_keys(cat).select(F.col("iddb").alias("artist"), F.lit(1).alias("_a"))
    b = band_node_keys(cat).select(F.col("iddb").alias("artist"), F.lit(1).alias("_b"))
    return (
        cat.artist.select(F.col("id").alias("artist"))
        .join(a, "artist", "left")
        .join(b, "artist", "left")
        .select(
            "artist",
            F.when(F.col("_a").isNotNull(), "Artist").when(F.col("_b").isNotNull(), "Band")
            .otherwise("unlabelled").alias("target"),
        )
    )


def track_credit_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Feed rows and tracks by what their performer became in the graph."""
    return track_ops.track_credit_coverage(_feed(spark, folder), performer_labels(spark, folder))


# Reference SQL (DuckDB dialect).
APPROX_TRACKS_PER_ARTIST_EXACT_SQL = """SELECT artist, CAST(count(DISTINCT track_id) AS DOUBLE) AS tracks
FROM r_track_artist GROUP BY artist"""

TRACK_CREDIT_COVERAGE_SQL = f"""WITH {EDGE_CTES},
t AS (SELECT f.track_id,
             CASE WHEN an.iddb IS NOT NULL THEN 'Artist' WHEN bn.iddb IS NOT NULL THEN 'Band'
                  WHEN a.id IS NOT NULL THEN 'unlabelled' ELSE 'missing' END AS target
      FROM r_track_artist f LEFT JOIN artist a ON a.id = f.artist
      LEFT JOIN artist_nodes an ON an.iddb = f.artist LEFT JOIN band_nodes bn ON bn.iddb = f.artist)
SELECT target, count(*) AS rows, count(DISTINCT track_id) AS tracks FROM t GROUP BY target"""


def import_track_credits(spark: SparkSession, folder: str) -> DataFrame:
    """Load the feed into a clean table, quarantining unusable rows."""
    return feed.import_track_credits(spark, _feed(spark, folder), _cat(spark, folder).artist,
                                     work_dir(spark, "import_track_credits"))


def merge_track_credits(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert what has arrived in the feed into a (track, performer) table."""
    return feed.merge_feed(spark, _feed(spark, folder), work_dir(spark, "merge_track_credits"))


def credit_outside_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Give each track the credit with exactly its performers, and store the credits still missing."""
    return credit_tracks(_cat(spark, folder), _feed(spark, folder), work_dir(spark, "credit_tracks"))[0]


IMPORT_TRACK_CREDITS_SQL = """SELECT DISTINCT track_id, artist, added_at FROM r_track_artist
WHERE track_id IS NOT NULL AND artist IN (SELECT id FROM artist)"""

MERGE_TRACK_CREDITS_SQL = """SELECT track_id, artist, min(added_at) AS first_added, max(added_at) AS last_added,
       count(*) AS arrivals
FROM r_track_artist WHERE track_id IS NOT NULL GROUP BY track_id, artist"""

TRACK_FEED_DAILY_COUNTS_SQL = """SELECT CAST(timezone('UTC', added_at) AS DATE) AS day, count(*) AS rows,
       count(DISTINCT track_id) AS tracks
FROM r_track_artist GROUP BY 1"""
