"""Loading the track-credit feed: a clean table with quarantine, and batch merges.

``import_track_credits`` splits the feed into usable rows and quarantined
ones ('null_track' first, then 'unknown_artist'), collapses exact repeats and
stores both as datasets of a store folder. Rerunning stores the same rows.

``merge_feed`` upserts what has arrived since the last merge into a table keyed by
(track_id, artist): first and last arrival time and the number of arrivals.
New rows and the stored table meet in one partially aggregated ``groupBy``,
so a hot key is reduced before the shuffle. The new table is committed together
with how many rows of the feed it holds and the ids of single batches merged
into it. Those are skipped from then on, so replaying a batch changes nothing
and a stopped merge can be started again, and since min, max and sum are
associative, any split of the feed into batches gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphweave.functions.indexing import with_stored_index
from graphweave.plans import store

CLEAN = "clean"
QUARANTINE = "quarantine"
MERGED = "track_credits"
MERGED_BATCHES = "track_credit_batches"
KEY = ["track_id", "artist"]


def unknown_performers(feed: DataFrame, artist: DataFrame) -> DataFrame:
    """Each ``artist`` of the feed that is no performer, once."""
    return feed.select("artist").distinct().join(artist.select(F.col("id").alias("artist")), "artist", "left_anti")


def classify_feed(feed: DataFrame, unknown: DataFrame) -> DataFrame:
    """Feed rows with ``reason``: NULL when usable, else 'null_track' or 'unknown_artist'."""
    return feed.join(unknown.withColumn("_unknown", F.lit(True)), "artist", "left").select(
        "track_id", "artist", "added_at",
        F.when(F.col("track_id").isNull(), "null_track")
        .when(F.col("artist").isNull() | F.col("_unknown").isNotNull(), "unknown_artist").alias("reason"),
    )


def usable_rows(classified: DataFrame) -> DataFrame:
    """The usable rows of a classified feed, once each.

    Repeats are rare, so they are only sought after the shuffle: before it, a task would just hold all of its rows.
    """
    columns = ["track_id", "artist", "added_at"]
    return classified.filter(F.col("reason").isNull()).select(*columns).repartition(*columns).distinct()


def import_track_credits(spark: SparkSession, feed: DataFrame, artist: DataFrame,
                         root: str) -> DataFrame:
    """Store the clean feed and its quarantine under ``root``; return the clean table."""
    unknown = unknown_performers(feed, artist).persist()
    try:
        unknown.count()  # once its small size is known, the feed needs no shuffle to meet it
        classified = classify_feed(feed, unknown)
        store.write_dataset(spark, root, QUARANTINE, classified.filter(F.col("reason").isNotNull()))
        store.write_dataset(spark, root, CLEAN, usable_rows(classified))
    finally:
        unknown.unpersist()
    return store.read_dataset(spark, root, CLEAN)


def merge_batches(spark: SparkSession, root: str, batches: DataFrame, feed_rows: int | None = None) -> None:
    """Merge the feed rows whose ``batch`` is not in the keyed table under ``root`` yet.

    ``feed_rows`` is how many rows of the feed, from its start, the table then holds.
    """
    known = store.commits(spark, root)
    info = known[MERGED].info if MERGED in known else {}
    if feed_rows is not None:
        info = info | {"feed_rows": feed_rows}
    ids = batches.select("batch").distinct()
    if MERGED in known:
        merged = store.read_dataset(spark, root, MERGED_BATCHES, known)
        batches, ids = batches.join(merged, "batch", "left_anti"), ids.union(merged).distinct()
    rows = batches.filter(F.col("track_id").isNotNull()).select(
        *KEY, F.col("added_at").alias("first_added"), F.col("added_at").alias("last_added"),
        F.lit(1).cast("bigint").alias("arrivals"),
    )
    if MERGED in known:
        rows = store.read_dataset(spark, root, MERGED, known).unionByName(rows)
    table = rows.groupBy(*KEY).agg(
        F.min("first_added").alias("first_added"), F.max("last_added").alias("last_added"),
        F.sum("arrivals").alias("arrivals"),
    )
    store.write_together(spark, root, [(MERGED, table, info), (MERGED_BATCHES, ids, {})])


def merge_batch(spark: SparkSession, root: str, batch: DataFrame, batch_id: str) -> bool:
    """Merge one batch into the keyed table under ``root``; False if already merged."""
    known = store.commits(spark, root)
    if MERGED in known:
        merged = store.read_dataset(spark, root, MERGED_BATCHES, known)
        if not merged.filter(F.col("batch") == batch_id).isEmpty():
            return False
    merge_batches(spark, root, batch.withColumn("batch", F.lit(batch_id)))
    return True


def merge_feed(spark: SparkSession, feed: DataFrame, root: str) -> DataFrame:
    """Merge the rows of the feed that no earlier call has merged; return the final table.

    The feed may only grow at its end, in stored order: rows in a file, files by name.
    """
    known = store.commits(spark, root)
    start = known[MERGED].info.get("feed_rows", 0) if MERGED in known else 0
    numbered = with_stored_index(feed, "_pos")
    end = (numbered.agg(F.max("_pos")).first()[0] or 0) + 1 if not feed.isEmpty() else 0
    if end > start:
        arrived = numbered.filter(F.col("_pos") >= start).drop("_pos")
        merge_batches(spark, root, arrived.withColumn("batch", F.lit(f"feed-{start}-{end}")), end)
    return read_merged(spark, root)


def read_merged(spark: SparkSession, root: str) -> DataFrame:
    """The current keyed table (empty when nothing was merged)."""
    if store.commits(spark, root).get(MERGED) is None:
        return spark.createDataFrame(
            [], "track_id string, artist bigint, first_added timestamp, last_added timestamp, arrivals bigint"
        )
    return store.read_dataset(spark, root, MERGED)
