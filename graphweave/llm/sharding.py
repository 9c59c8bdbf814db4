"""A reproducible global shuffle into equal shards, by a permutation that can be computed.

Rows are numbered in id order. A Feistel network permutes the numbers; results outside the table
are permuted again until they fall inside (cycle walking). The permuted number gives shard and
slot, so that anyone can tell where a row is, or which row is at a place, without a lookup table.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from pyspark.sql.window import Window

from graphweave.llm.textbytes import mix
from graphweave.session import work_dir

ROUNDS = 6


def _round_keys(seed: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(1, 1 << 63, ROUNDS, dtype=np.uint64)


def _walk(rows: np.ndarray, n: int, seed: int, back: bool) -> np.ndarray:
    half = np.uint64(max(1, (max(n - 1, 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    out, keys = np.array(rows, dtype=np.uint64), _round_keys(seed)
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> half, out[todo] & mask
        for key in keys[::-1] if back else keys:
            if back:
                left, right = right ^ (mix(left + key) & mask), left
            else:
                left, right = right, left ^ (mix(right + key) & mask)
        out[todo] = left << half | right
        todo = todo[out[todo] >= n]
    return out.astype(np.int64)


def permute(rows: np.ndarray, n: int, seed: int) -> np.ndarray:
    """Where each of the row numbers 0 to n - 1 goes; one-to-one on that range."""
    return _walk(rows, n, seed, back=False)


def locate(rows: np.ndarray, n: int, shards: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Shard and slot of row numbers."""
    at = permute(rows, n, seed)
    return at % shards, at // shards


def row_at(shard: np.ndarray, slot: np.ndarray, n: int, shards: int, seed: int) -> np.ndarray:
    """The row number at a shard and slot: the inverse of ``locate``."""
    return _walk(np.asarray(slot) * shards + np.asarray(shard), n, seed, back=True)


def shuffle_into_shards(df: DataFrame, keys: list[str], shards: int, seed: int = 1) -> DataFrame:
    """``df`` with ``row`` (its number in ``keys`` order), ``shard`` and ``slot``.

    Shards differ by one row at most and their slots have no gaps. Rows equal in all ``keys`` are
    numbered in any order. Null keys come first. Only ``df``'s own columns are moved, so pass
    slim rows.
    """
    spark = df.sparkSession
    folder = work_dir(spark, "shard-ranges")
    df.repartitionByRange(*keys).withColumn("_range", F.spark_partition_id()).write.parquet(folder)
    stored = spark.read.schema(df.withColumn("_range", F.lit(0)).schema).parquet(folder)
    counts = sorted((r["_range"], r["n"]) for r in stored.groupBy("_range").agg(F.count(F.lit(1)).alias("n")).collect())
    n = sum(c for _, c in counts)
    before = np.cumsum([0, *(c for _, c in counts)]).tolist()
    # One row for each range: as many as there were tasks.
    offsets = spark.createDataFrame([(r, b) for (r, _), b in zip(counts, before)], "_range int, _before long")
    inside = F.row_number().over(Window.partitionBy("_range").orderBy(*keys)) - 1

    @F.pandas_udf(LongType())
    def permuted(rows: pd.Series) -> pd.Series:
        return pd.Series(permute(rows.to_numpy(), n, seed))

    return (stored.join(F.broadcast(offsets), "_range")
            .withColumn("row", F.col("_before") + inside).drop("_range", "_before")
            .withColumn("_at", permuted("row"))
            .withColumn("shard", (F.col("_at") % shards).cast("int"))
            .withColumn("slot", F.expr(f"_at div {shards}")).drop("_at"))
