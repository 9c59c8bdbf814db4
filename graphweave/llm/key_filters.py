"""Bloom filters over 64-bit keys, filled by tasks and sent to every executor.

A filter has a fixed upper size. The driver receives its bits as 64-bit words, never the keys.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, LongType

from graphweave.llm.textbytes import mix

#: The most a filter may take on each executor.
MAX_BYTES = 32 << 20


@dataclass
class KeyFilter:
    bits: np.ndarray
    hashes: int
    seed: int = 0

    def has(self, keys: np.ndarray) -> np.ndarray:
        """True for every key that was added, and for a few others."""
        out = np.ones(len(keys), dtype=bool)
        for at in positions(keys, len(self.bits) * 64, self.hashes, self.seed):
            out &= (self.bits[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool)
        return out


def positions(keys: np.ndarray, size: int, hashes: int, seed: int) -> Iterator[np.ndarray]:
    """The bit of each key under each hash function; another seed gives other functions."""
    for k in range(hashes):
        yield mix(mix(keys.astype(np.uint64)) + np.uint64(seed * 64 + k)) % np.uint64(size)


def build_filter(keys: DataFrame, n: int, bits_per_key: int, hashes: int, seed: int = 0) -> KeyFilter | None:
    """A filter with the ``n`` long values of column ``key``, or ``None`` if it would be too large."""
    words = n * bits_per_key // 64 + 1
    if words * 8 > MAX_BYTES:
        return None

    @F.pandas_udf(ArrayType(LongType()))
    def bits(values: pd.Series) -> pd.Series:
        return pd.Series(list(np.stack([p.astype(np.int64) for p in positions(values.to_numpy(), words * 64, hashes, seed)], 1)))

    found = (keys.select(F.explode(bits("key")).alias("at"))
             .groupBy(F.shiftright("at", 6).alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(at & 63 as int))")).alias("value")).toPandas())
    out = np.zeros(words, dtype=np.uint64)
    out[found["word"].to_numpy(dtype=np.int64)] = found["value"].to_numpy(dtype=np.int64).view(np.uint64)
    return KeyFilter(out, hashes, seed)


def taken_by(spark, level: KeyFilter):
    """A function from a long column without nulls to whether the filter takes it."""
    shared = spark.sparkContext.broadcast(level)

    @F.pandas_udf(BooleanType())
    def taken(keys: pd.Series) -> pd.Series:
        return pd.Series(shared.value.has(keys.to_numpy()))

    return taken


def filter_of(ids: DataFrame) -> KeyFilter | None:
    """A filter that takes all values of ``ids.key`` and few others; ``None``, for all, if there are too many."""
    distinct = ids.select("key").distinct()
    return build_filter(distinct, distinct.count(), 10, 5)


def may_match(ids: DataFrame) -> Callable[[Column], Column]:
    """A condition on a long column that holds for all values of ``ids.key`` and few others.

    Put it before a join, so that rows without a partner are not shuffled. It changes no result:
    with more keys than a filter holds it is true everywhere, and the join does all the work.
    """
    level = filter_of(ids)
    return (lambda column: F.lit(True)) if level is None else taken_by(ids.sparkSession, level)


def id_key(column: str = "doc_id") -> Column:
    """An id as a filter's key; those without one share a key."""
    return F.coalesce(F.col(column).cast("long"), F.lit(-1))


def without_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` without the rows whose ``doc_id`` is in ``ids``; only rows that may be are shuffled."""
    gone = ids.select(F.col("doc_id").alias("__gone_id"))
    near = may_match(ids.select(id_key().alias("key")))(id_key())
    return docs.filter(~near).unionAll(
        docs.filter(near).join(gone, F.col("doc_id") == F.col("__gone_id"), "left_anti"))
