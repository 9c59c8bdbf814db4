"""Exact duplicates by exchange of Golomb-coded fingerprints.

Each task fingerprints its texts and sends every owner of a fingerprint range one sorted,
Golomb-Rice coded list. An owner answers each list with a bitmap of the fingerprints that
other lists hold too. Only texts that the bitmaps (or their own task) mark as suspects are
compared byte by byte; a partial aggregation first reduces the copies in a task to one.

Two texts are equal when they are identical after A-Z is lower-cased; null counts as empty.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType
from pyspark.sql.window import Window

from graphweave.llm.batch_size import text_batches
from graphweave.llm.key_filters import id_key, may_match
from graphweave.session import work_dir

#: Rows whose fingerprints a task sends at once, and fingerprints that one owner compares.
ROWS_PER_LIST = 1 << 18
ROWS_PER_OWNER = 1 << 22
#: A group with at least this fraction of all rows (one in so many) is joined without moving its rows.
LARGE_SHARE = 2000
_SIGNED = ("block long, row long, doc_id long, owner int, slot int, suspect boolean, "
           "sha binary, coded binary, kind int")


def encode_sorted(values: np.ndarray) -> bytes:
    """Golomb-Rice code of sorted, distinct 64-bit integers: all quotients in unary, then all remainders."""
    gaps = np.diff(values, prepend=np.uint64(0))
    width = max(0, int(math.log2(max(float(gaps.mean(dtype=np.float64)) * math.log(2), 1)))) if len(gaps) else 0
    stops = np.cumsum((gaps >> np.uint64(width)).astype(np.int64) + 1) - 1
    unary = np.zeros(int(stops[-1]) + 1 if len(stops) else 0, dtype=bool)
    unary[stops] = True
    shifts = np.arange(width, dtype=np.uint64)
    rest = (gaps[:, None] >> shifts & np.uint64(1)).astype(bool)
    head = np.array([len(values), len(unary), width], dtype="<u8").tobytes()
    return head + np.packbits(unary).tobytes() + np.packbits(rest.ravel()).tobytes()


def decode_sorted(coded: bytes) -> np.ndarray:
    """The integers that ``encode_sorted`` coded."""
    n, n_unary, width = (int(x) for x in np.frombuffer(coded, dtype="<u8", count=3))
    body = np.frombuffer(coded, dtype=np.uint8, offset=24)
    split = (n_unary + 7) // 8
    stops = np.flatnonzero(np.unpackbits(body[:split], count=n_unary))
    gaps = (np.diff(stops, prepend=-1) - 1).astype(np.uint64) << np.uint64(width)
    rest = np.unpackbits(body[split:], count=n * width).reshape(n, width).astype(np.uint64)
    return np.cumsum(gaps + (rest << np.arange(width, dtype=np.uint64)).sum(axis=1, dtype=np.uint64), dtype=np.uint64)


def _digest(text: str | None) -> bytes:
    return hashlib.sha256((text or "").encode("utf-8").lower()).digest()  # bytes.lower() changes A-Z only


def _sign(n_owners: int):
    def lists(block: int, first_row: int, ids: pa.Array, shas: list[bytes]) -> Iterator[pa.RecordBatch]:
        prints = np.frombuffer(b"".join(x[:8] for x in shas), dtype=">u8").astype(np.uint64)
        values, where, times = np.unique(prints, return_inverse=True, return_counts=True)
        owner = ((values >> np.uint64(32)) * np.uint64(n_owners) >> np.uint64(32)).astype(np.int32)
        bounds = np.searchsorted(owner, np.arange(n_owners + 1))
        slot = np.arange(len(values)) - bounds[owner]
        n = len(shas)
        yield pa.RecordBatch.from_pydict({
            "block": np.full(n, block), "row": first_row + np.arange(n), "doc_id": ids,
            "owner": owner[where], "slot": slot[where].astype(np.int32), "suspect": (times > 1)[where],
            "sha": pa.array(shas, pa.binary()), "coded": pa.nulls(n, pa.binary()), "kind": np.zeros(n, np.int32)})
        full = np.flatnonzero(np.diff(bounds))
        m = len(full)
        yield pa.RecordBatch.from_pydict({
            "block": np.full(m, block), "row": pa.nulls(m, pa.int64()), "doc_id": pa.nulls(m, pa.int64()),
            "owner": full.astype(np.int32), "slot": pa.nulls(m, pa.int32()), "suspect": pa.nulls(m, pa.bool_()),
            "sha": pa.nulls(m, pa.binary()),
            "coded": pa.array([encode_sorted(values[bounds[k] : bounds[k + 1]]) for k in full], pa.binary()),
            "kind": np.ones(m, np.int32)})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 24
        ids, shas, done = [], [], 0
        for batch in batches:
            ids.append(batch.column(0))
            shas += [_digest(x.as_py()) for x in batch.column(1)]
            if len(shas) >= ROWS_PER_LIST:
                yield from lists(block, (block << 16) + done, pa.concat_arrays(ids), shas)
                block, done, ids, shas = block + 1, done + len(shas), [], []
        if shas:
            yield from lists(block, (block << 16) + done, pa.concat_arrays(ids), shas)

    return run


def _shared_bits(lists: pd.DataFrame) -> pd.DataFrame:
    """For the lists that one owner got, a bitmap each: which of their fingerprints are in another list."""
    values = [decode_sorted(x) for x in lists["coded"]]
    together = np.sort(np.concatenate(values))
    shared = np.unique(together[1:][together[1:] == together[:-1]])
    bits = [np.packbits(np.isin(x, shared, assume_unique=True)).tobytes() for x in values]
    return pd.DataFrame({"block": lists["block"], "owner": lists["owner"], "bits": bits})


def _read_bits(rows: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
    """The rows of one list block that an answer, or the block itself, marks as suspects."""
    suspect = rows["suspect"].to_numpy(dtype=bool)
    owner, slot = rows["owner"].to_numpy(), rows["slot"].to_numpy()
    order = np.argsort(owner, kind="stable")
    for who, bits in zip(answers["owner"], answers["bits"]):
        at = order[np.searchsorted(owner, who, "left", order) : np.searchsorted(owner, who, "right", order)]
        suspect[at] |= np.unpackbits(np.frombuffer(bits, np.uint8))[slot[at]].astype(bool)
    return rows.loc[suspect, ["row", "doc_id", "sha"]]


@F.pandas_udf(BinaryType())
def _lowered(text: pd.Series) -> pd.Series:
    return text.map(lambda x: (x or "").encode("utf-8").lower())


@F.pandas_udf(BinaryType())
def text_digest(text: pd.Series) -> pd.Series:
    """SHA-256 of the text with A-Z lower-cased; null counts as empty."""
    return text.map(_digest)


def exact_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One row per row of ``docs``: which of its equal texts stays.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``. Of equal texts the row with the
    largest id stays; of rows that repeat both id and text, exactly one is ``kept``. Null and
    empty texts are equal to each other. A null id stays only if its whole group has none.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    n_rows = docs.count()
    n_owners = max(1, math.ceil(n_rows / ROWS_PER_OWNER))
    folder = work_dir(spark, "exact-duplicates")
    with text_batches(spark):
        texts.mapInArrow(_sign(n_owners), _SIGNED).write.partitionBy("kind").parquet(folder)
    signed = spark.read.schema(_SIGNED).parquet(folder)
    rows = signed.filter("kind = 0").select("block", "row", "doc_id", "owner", "slot", "suspect", "sha")
    bits = (signed.filter("kind = 1").select("block", "owner", "coded")
            .groupBy("owner").applyInPandas(_shared_bits, "block long, owner int, bits binary"))
    suspects = (rows.groupBy("block").cogroup(bits.groupBy("block"))
                .applyInPandas(_read_bits, "row long, doc_id long, sha binary"))
    suspects.write.parquet(f"{folder}-suspects")
    suspects = spark.read.schema("row long, doc_id long, sha binary").parquet(f"{folder}-suspects")

    ids = suspects.select(F.col("doc_id").alias("suspect_id"))
    near = may_match(suspects.select(id_key().alias("key")))
    verified = (texts.filter(near(id_key())).join(ids, F.col("doc_id").eqNullSafe(F.col("suspect_id")), "left_semi")
                .groupBy(_lowered("text").alias("lowered")).agg(F.count(F.lit(1)).alias("n"))
                .filter("n > 1").select(F.unhex(F.sha2("lowered", 256)).alias("sha")))
    kept = suspects.groupBy("sha").agg(
        F.max(F.struct("doc_id", "row")).alias("keep"), F.count(F.lit(1)).alias("group_size"))
    with text_batches(spark):
        kept.join(verified, "sha", "left_semi").write.parquet(f"{folder}-groups")
    groups = spark.read.schema("sha binary, keep struct<doc_id: long, row: long>, group_size long").parquet(f"{folder}-groups")
    # At most LARGE_SHARE groups can be this large, so they fit every task and their rows stay put.
    large = F.broadcast(groups.filter(F.col("group_size") * LARGE_SHARE >= n_rows))
    others = rows.join(large, "sha", "left_anti").join(groups.filter(F.col("group_size") * LARGE_SHARE < n_rows), "sha", "left")
    return rows.join(large, "sha").unionByName(others).select(
        "doc_id",
        F.when(F.col("keep").isNull(), F.col("doc_id")).otherwise(F.col("keep.doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("row") == F.col("keep.row"), F.lit(True)).alias("kept"),
        F.lower(F.hex("sha")).alias("text_sha256"))


def without_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns unchanged."""
    copies = exact_duplicates(docs).filter("group_size > 1")
    copies.write.parquet(folder := work_dir(docs.sparkSession, "kept-copies"))
    copies = docs.sparkSession.read.schema(copies.schema).parquet(folder)
    near = may_match(copies.select(id_key().alias("key")))(id_key())
    marks = copies.groupBy("doc_id", "text_sha256").agg(F.max("kept").alias("stays")).select(
        F.col("doc_id").alias("id"), F.unhex("text_sha256").alias("sha"), "stays")
    rest = docs.filter(near).select(F.struct(*map(_quoted, docs.columns)).alias("row"), text_digest("text").alias("digest"))
    same = F.col("row.doc_id").eqNullSafe(F.col("id")) & (F.col("digest") == F.col("sha"))
    one = Window.partitionBy("row.doc_id", "digest").orderBy("stays")  # rows that repeat id and text
    rest = (rest.join(marks, same, "left").withColumn("copy", F.row_number().over(one))
            .filter("stays is null or (stays and copy = 1)").select("row.*"))
    return docs.filter(~near).unionAll(rest)


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
