"""Packing texts into padded batches with the least padding.

Texts longer than a sequence are cut into pieces, losing nothing. One pass counts the pieces of
each length; dynamic programming over that histogram finds the bucket widths with the least
padding of all possible ones. Inside a bucket, pieces form batches that fill a token budget.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from graphweave.session import work_dir

#: Rows of a bucket that one task puts in order; larger buckets are dealt over several.
ROWS_PER_TASK = 100_000


def bucket_widths(histogram: np.ndarray, buckets: int) -> list[int]:
    """The widths, in ascending order, that pad the least; ``histogram[n]`` counts pieces of n tokens.

    Every piece goes to the narrowest bucket that holds it. Uses fewer buckets if there are fewer lengths.
    """
    lengths = np.flatnonzero(histogram)
    if not len(lengths):
        return []
    pieces = np.concatenate(([0], np.cumsum(histogram[lengths], dtype=np.float64)))
    tokens = np.concatenate(([0], np.cumsum(histogram[lengths] * lengths, dtype=np.float64)))
    n, best, cuts = len(lengths), np.full(len(lengths) + 1, np.inf), []
    best[0] = 0
    for _ in range(min(buckets, n)):
        nearest = np.zeros(n + 1, dtype=np.int64)
        after = np.full(n + 1, np.inf)
        for j in range(1, n + 1):
            cost = best[:j] + lengths[j - 1] * (pieces[j] - pieces[:j]) - (tokens[j] - tokens[:j])
            nearest[j] = np.argmin(cost)
            after[j] = cost[nearest[j]]
        best = after
        cuts.append(nearest)
    widths, j = [], n
    for nearest in reversed(cuts):
        widths.append(int(lengths[j - 1]))
        j = nearest[j]
    return widths[::-1]


def pack(lengths: DataFrame, sequence: int = 2048, batch_tokens: int = 65536, buckets: int = 16) -> DataFrame:
    """Batches for rows of ``doc_id, n_tokens``.

    Returns one row per piece: ``doc_id, piece, start, length, width, batch, slot, padding``, where
    ``start`` is the piece's first token in its text and ``batch`` is unique over all buckets. A
    batch has at most ``batch_tokens`` tokens, padding included. Rows without tokens have no piece.
    A repeated id gives the pieces of each of its rows.
    """
    if not 1 <= sequence <= batch_tokens:
        raise ValueError("a batch must hold at least one full sequence")
    spark = lengths.sparkSession
    folder = work_dir(spark, "text-lengths")  # counting tokens may be dear, and both passes need the lengths
    lengths.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("n_tokens").cast("long").alias("n_tokens")
                   ).write.parquet(folder)
    lengths = spark.read.schema("doc_id long, n_tokens long").parquet(folder)
    count = F.expr(f"(n_tokens + {sequence - 1}) div {sequence}")
    pieces = (lengths.filter("n_tokens > 0")
              .select("doc_id", "n_tokens", F.explode(F.sequence(F.lit(0).cast("long"), count - 1)).alias("piece"))
              .select("doc_id", "piece", (F.col("piece") * sequence).alias("start"),
                      F.least(F.lit(sequence), F.col("n_tokens") - F.col("piece") * sequence).cast("int").alias("length")))
    histogram = np.zeros(sequence + 1, dtype=np.int64)
    for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect():  # one row per length
        histogram[r["length"]] = r["n"]
    widths = bucket_widths(histogram, buckets)
    if not widths:
        widths = [sequence]
    totals = np.diff(np.cumsum(histogram)[[0, *widths]])
    plan = [(i, w, batch_tokens // w, int(-(-t // ROWS_PER_TASK))) for i, (w, t) in enumerate(zip(widths, totals))]
    table = spark.createDataFrame(plan, "bucket int, width int, rows_per_batch int, parts int")
    bucket = F.lit(0)
    for w in widths[:-1]:
        bucket = bucket + (F.col("length") > w).cast("int")
    part = F.pmod(F.xxhash64("doc_id", "piece"), F.col("parts"))
    place = F.row_number().over(Window.partitionBy("bucket", "part").orderBy("doc_id", "piece", "length")) - 1
    return (pieces.withColumn("bucket", bucket).join(F.broadcast(table), "bucket")
            .withColumn("part", part).withColumn("place", place)
            .select("doc_id", "piece", "start", "length", "width",
                    F.concat_ws("-", "width", "part", F.expr("place div rows_per_batch")).alias("batch"),
                    F.expr("cast(place % rows_per_batch as int)").alias("slot"),
                    (F.col("width") - F.col("length")).alias("padding")))
