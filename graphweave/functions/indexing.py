"""Consecutive row numbers 0..n-1 without moving rows into one task.

Spark's ``row_number()`` over an unpartitioned window sorts everything in a
single task. Here each row gets ``monotonically_increasing_id()``, whose
high bits are the partition index and whose low bits count rows within the
partition; a tiny aggregate counts rows per partition and a running sum over
those counts (one row per partition, so a bounded broadcast) gives each
partition its offset. The input must be deterministic (for example a stored
table), because the ids are computed twice: once to count, once to number.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

_LOW_BITS = 33


def with_row_index(df: DataFrame, name: str = "row_index") -> DataFrame:
    """``df`` with a bigint column ``name`` numbering its rows 0..n-1 in the order Spark reads them."""
    tagged = df.withColumn("_mid", F.monotonically_increasing_id()).withColumn(
        "_part", F.shiftright("_mid", _LOW_BITS)
    )
    per_part = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per input partition: the running sum is over a bounded table.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    local = F.col("_mid") - F.shiftleft(F.col("_part"), _LOW_BITS)
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + local).cast("bigint"))
        .drop("_mid", "_part", "_offset")
    )


def with_stored_index(df: DataFrame, name: str = "row_index") -> DataFrame:
    """``df`` with a bigint column ``name`` numbering its rows in stored order.

    Spark reads large files first, so rows of a Parquet table are numbered by
    file name and by their place in the file. Rows filtered out leave gaps.
    Other inputs have no stored order and are numbered as they are read.
    """
    try:
        tagged = df.select("*", F.col("_metadata.file_path").alias("_file"),
                           F.col("_metadata.row_index").alias("_at"))
    except AnalysisException:
        return with_row_index(df, name)
    per_file = tagged.groupBy("_file").agg((F.max("_at") + 1).alias("_n"))
    # One row per file.
    before = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_file.select("_file", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (
        tagged.join(offsets, "_file")
        .withColumn(name, (F.col("_offset") + F.col("_at")).cast("bigint"))
        .drop("_file", "_at", "_offset")
    )


def rank_by_key(df: DataFrame, key: str, folder: str, name: str = "rank") -> DataFrame:
    """``df`` with ``name`` = 0-based position of each row in ``key`` order (unique keys).

    The rows are range-partitioned on ``key``, so partition ``p`` holds one
    contiguous key range; the partition index is stored with each row in
    ``folder``. Ranks are then the offset of the range (a running sum over
    one row per partition) plus the position inside it, found by a window per
    partition whose size the range partitioning keeps balanced.
    """
    spark = df.sparkSession
    ranged = df.repartitionByRange(key).withColumn("_range", F.spark_partition_id())
    ranged.write.parquet(folder)
    stored = spark.read.parquet(folder)
    per_range = stored.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_range.select(
        "_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    inside = F.row_number().over(Window.partitionBy("_range").orderBy(key)) - 1
    return (
        stored.join(F.broadcast(offsets), "_range")
        .withColumn(name, (F.col("_offset") + inside).cast("bigint"))
        .drop("_range", "_offset")
    )
