"""Daily track-credit counts from the feed read as a stream.

Files of the feed land in a folder and are read in arrival order. Rows carry
their event time ``added_at`` and may arrive late; the watermark allows
``lateness`` (21 days by default) before a day is closed.

Two chained event-time aggregations, both stateful and append-only:

1. per (UTC day, track_id): the rows of that track on that day;
2. per UTC day: rows = the sum of those counts, tracks = the non-NULL
   track ids among them.

In append mode a day is written once, when the watermark has passed its
end, so every emitted row is final. The file sink and the checkpoint make
the output exactly-once: a restarted query resumes from its last committed
batch without counting anything twice. State is bounded: a day's groups are
dropped once it is final.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphweave.sources.catalog import SCHEMAS

DEFAULT_LATENESS = "21 days"
#: Both aggregations open and commit a store for each partition of their state, in every batch, however few its rows.
STATE_PARTITIONS = 12


def daily_counts_stream(stream: DataFrame, lateness: str = DEFAULT_LATENESS) -> DataFrame:
    """The streaming plan: (day, rows, tracks) for each closed UTC day."""
    per_track = (
        stream.withWatermark("added_at", lateness)
        .groupBy(F.window("added_at", "1 day").alias("day_window"), "track_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_day = per_track.groupBy(F.window(F.window_time("day_window"), "1 day").alias("w")).agg(
        F.sum("n").alias("rows"), F.count("track_id").alias("tracks")
    )
    day = F.date_from_unix_date((F.unix_seconds(F.col("w.start")) / 86400).cast("int"))
    return per_day.select(day.alias("day"), F.col("rows").cast("bigint").alias("rows"),
                          F.col("tracks").cast("bigint").alias("tracks"))


def run_daily_counts(spark: SparkSession, landing: str, sink: str, checkpoint: str,
                     lateness: str = DEFAULT_LATENESS, files_per_batch: int = 1,
                     state_partitions: int = STATE_PARTITIONS) -> DataFrame:
    """Process every file now in ``landing``, append closed days to ``sink``, return the sink.

    Restarting with the same ``checkpoint`` continues where the last run
    stopped; files already processed are not read again. The first run fixes
    the number of ``state_partitions``; about one for each core is best.
    """
    stream = (
        spark.readStream.schema(SCHEMAS["r_track_artist"])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing)
    )
    writer = (
        daily_counts_stream(stream, lateness).writeStream.format("parquet")
        .outputMode("append")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
    )
    # A stream takes the session's settings as they are when it starts.
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", state_partitions)
    try:
        query = writer.start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    query.awaitTermination()
    return spark.read.schema("day date, rows bigint, tracks bigint").parquet(sink)
