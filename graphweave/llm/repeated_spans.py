"""Removal of long byte strings that occur earlier in the corpus.

A sparse, distributed take on prefix doubling over a suffix array. Of all suffixes only those at
anchors are ranked: the places whose next ``SEED`` bytes hash lowest among the places a
``LENGTH``-byte string offers, so that equal strings have equal anchors. Suffixes are first ranked
by their seed; those whose seed is unique are done. The rest are ranked by the whole stretch that
the strings of an anchor cover. Only where stretches with one seed differ are single strings ranked,
by the pair of ranks of their two halves. Ranks are hashes, so that a partition can compare its own
without a global sort. Strings go to the partition of their anchor's seed: equal ones meet, and
neighbours stay together, so that what repeats side by side is one range.

Every task first drops what it can decide alone. A string in a third of all texts thus reaches a
partition once for each task, not once for each text.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphweave.llm.key_filters import may_match
from graphweave.llm.textbytes import Block, mix, powers, prefix_hashes, span_hashes, text_blocks
from graphweave.session import work_dir

LENGTH = 100
SEED = 32
#: Text whose anchors one partition compares, strings that one compares, and ranks that a task gathers before it compares them.
BYTES_PER_PART = 32 << 20
STRINGS_PER_PART = 1 << 20
RANKS_PER_LIST = 1 << 19
_BLOCK = 1 << 19
#: A ranked string: two ranks, the document (id and hash of its text), and the starts it stands for.
RANKED = np.dtype([("first", "u8"), ("second", "u8"), ("doc", "i8"), ("text", "i4"), ("start", "u4"), ("more", "u1")])
_FOUND = "kind int, part int, ranked binary, doc long, text int, start long, stop long"


def _seeds(sums: np.ndarray) -> np.ndarray:
    """Hash of the ``SEED`` bytes from each place on."""
    return mix((sums[SEED:] - sums[:-SEED]) * powers(len(sums) - SEED, inverse=True))


def _least(seeds: np.ndarray) -> np.ndarray:
    """The least of the seeds that each ``LENGTH``-byte string offers."""
    least, span, width = seeds, 1, LENGTH - SEED + 1
    while span * 2 <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    return np.minimum(least[: span - width], least[width - span :]) if span < width else least


def anchor_ranks(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """For each anchor: its seed's and stretch's ranks and starts (``doc`` left 0), and its text's index."""
    data, offsets = block.data, block.offsets
    n = len(data)
    out = np.zeros(0, dtype=RANKED)
    if n < LENGTH:
        return out, np.zeros(0, dtype=np.int64)
    sums = prefix_hashes(data)
    seeds = _seeds(sums)
    place = np.uint64((1 << max(20, n.bit_length())) - 1)
    least = _least((seeds & ~place) | np.arange(len(seeds), dtype=np.uint64))  # of equal hashes, the leftmost
    starts = np.flatnonzero(np.arange(len(least)) + LENGTH <= np.repeat(offsets[1:], np.diff(offsets))[: len(least)])
    if not len(starts):
        return out, np.zeros(0, dtype=np.int64)
    anchors = (least[starts] & place).astype(np.int64)
    text = np.searchsorted(offsets, starts, "right") - 1
    new = np.flatnonzero(np.concatenate(([True], (anchors[1:] != anchors[:-1]) | (text[1:] != text[:-1]))))
    low, high, at, text = starts[new], starts[np.append(new[1:], len(starts)) - 1], anchors[new], text[new]
    out = np.zeros(len(new), dtype=RANKED)
    out["first"] = seeds[at]
    out["second"] = mix(span_hashes(sums, low, high + LENGTH) + (at - low).astype(np.uint64) * np.uint64(LENGTH)
                        + (high - low).astype(np.uint64))
    out["start"], out["more"] = low - offsets[text], high - low
    return out, text


def string_ranks(data: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Every string that starts in the given ranges, ranked by its anchor's seed and its two halves."""
    n = high - low + 1
    starts = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
    starts = np.unique(starts)
    sums, half = prefix_hashes(data), LENGTH // 2
    out = np.zeros(len(starts), dtype=RANKED)
    out["first"] = _least(_seeds(sums))[starts]
    halves = span_hashes(sums, starts, starts + half), span_hashes(sums, starts + half, starts + LENGTH)
    out["second"] = mix(halves[0] + mix(halves[1]))
    out["start"] = starts
    return out


def compare(ranked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``ranked`` sorted by both ranks, then by place, and which of it repeats the one before.

    A place that occurs twice, as the rows of one document do, is kept once and repeats nothing.
    """
    ranked = ranked[np.lexsort([ranked[k] for k in ("start", "text", "doc", "second", "first")])]
    new = np.ones(len(ranked), dtype=bool)
    new[1:] = np.any([ranked[k][1:] != ranked[k][:-1] for k in ("first", "second", "doc", "text", "start")], axis=0)
    ranked = ranked[new]
    again = np.zeros(len(ranked), dtype=bool)
    again[1:] = (ranked["first"][1:] == ranked["first"][:-1]) & (ranked["second"][1:] == ranked["second"][:-1])
    return ranked, again


def _rows(kind: int, ranked: np.ndarray, parts: int = 1) -> pa.RecordBatch:
    """Byte ranges of documents that ``ranked`` stands for, those that meet or overlap made one."""
    ranked = ranked[np.lexsort([ranked[k] for k in ("start", "text", "doc")])]
    start = ranked["start"].astype(np.int64)
    stop = start + ranked["more"] + (LENGTH if kind == 1 else 0)
    if kind == 1 and len(ranked):
        other = (ranked["doc"][1:] != ranked["doc"][:-1]) | (ranked["text"][1:] != ranked["text"][:-1])
        new = np.flatnonzero(np.concatenate(([True], other | (start[1:] > stop[:-1]))))
        # Stops rise with starts only within one kind of string, so take each run's largest.
        ranked, start, stop = ranked[new], start[new], np.maximum.reduceat(stop, new)
    n = len(ranked)
    return pa.RecordBatch.from_arrays(
        [np.full(n, kind, np.int32), (start % parts).astype(np.int32), pa.nulls(n, pa.binary()), np.ascontiguousarray(ranked["doc"]),
         np.ascontiguousarray(ranked["text"]), start, stop],
        names=["kind", "part", "ranked", "doc", "text", "start", "stop"])


def _to_parts(ranked: list[np.ndarray], parts: int) -> Iterator[pa.RecordBatch]:
    """What a task sends on: ranges it knows to repeat, and the first of each string for its partition."""
    everything, again = compare(np.concatenate(ranked))
    yield _rows(1, everything[again], parts)
    kept = everything[~again]
    part = (kept["first"] % np.uint64(parts)).astype(np.int32)
    order = np.argsort(part, kind="stable")
    there, begin = np.unique(part[order], return_index=True)
    packed = [x.tobytes() for x in np.split(kept[order], begin[1:])] if len(kept) else []
    m = len(there)
    yield pa.RecordBatch.from_arrays(
        [np.zeros(m, np.int32), there, pa.array(packed, pa.binary()), *[pa.nulls(m, t) for t in (pa.int64(), pa.int32(), pa.int64(), pa.int64())]],
        names=["kind", "part", "ranked", "doc", "text", "start", "stop"])


def _rank_anchors(parts: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, n = [], 0
        for batch in batches:
            docs, hashes = (batch.column(i).to_numpy() for i in (0, 1))
            for block in text_blocks(batch.column(2), _BLOCK):
                ranked, text = anchor_ranks(block)
                ranked["doc"], ranked["text"] = docs[block.first_row + text], hashes[block.first_row + text]
                waiting.append(ranked)
                n += len(ranked)
                if n >= RANKS_PER_LIST:
                    yield from _to_parts(waiting, parts)
                    waiting, n = [], 0
        if waiting:
            yield from _to_parts(waiting, parts)

    return run


def _rank_strings(parts: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, n = [], 0
        for batch in batches:
            for doc, text_hash, text, ranges in zip(*(batch.column(i) for i in range(4))):
                span = np.array(ranges.as_py(), dtype=np.int64)
                data = np.frombuffer(text.as_buffer(), dtype=np.uint8)
                ranked = string_ranks(data, span >> 32, span & 0xFFFFFFFF)
                ranked["doc"], ranked["text"] = doc.as_py(), text_hash.as_py()
                waiting.append(ranked)
                n += len(ranked)
                if n >= RANKS_PER_LIST:
                    yield from _to_parts(waiting, parts)
                    waiting, n = [], 0
        if waiting:
            yield from _to_parts(waiting, parts)

    return run


def _settle(table: pa.Table, undecided: bool) -> pa.Table:
    """Ranges that repeat among the strings of one partition, and anchors whose stretches differ."""
    lists = table.column("ranked").drop_null()
    ranked = np.concatenate([np.zeros(0, RANKED), *(np.frombuffer(x.as_buffer(), dtype=RANKED) for x in lists)])
    ranked, again = compare(ranked)
    found = [*table.filter(pc.equal(table.column("kind"), 1)).to_batches(), _rows(1, ranked[again])]
    if undecided:
        kept = ranked[~again]
        alike = np.zeros(len(kept) + 1, dtype=bool)
        alike[1:-1] = kept["first"][1:] == kept["first"][:-1]
        found.append(_rows(2, kept[alike[1:] | alike[:-1]]))
    return pa.Table.from_batches(found)


def _settle_anchors(table: pa.Table) -> pa.Table:
    return _settle(table, True)


def _settle_strings(table: pa.Table) -> pa.Table:
    return _settle(table, False)


def _exchange(ranked: DataFrame, settle, folder: str) -> DataFrame:
    """Each list to its partition, and what that decides; ranges already decided go along."""
    ranked.groupBy("part").applyInArrow(settle, _FOUND).write.partitionBy("kind").parquet(folder)
    return ranked.sparkSession.read.schema(_FOUND).parquet(folder)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc_id, text, ranges in zip(*(batch.column(i) for i in range(3))):
            span = np.sort(np.array(ranges.as_py(), dtype=np.int64))
            start, stop = span >> 32, np.maximum.accumulate(span & 0xFFFFFFFF)
            new = np.flatnonzero(np.concatenate(([True], start[1:] > stop[:-1])))
            start, stop = start[new], stop[np.append(new[1:], len(stop)) - 1]
            data, digest, at = text.as_buffer(), hashlib.sha256(), 0
            for a, b in zip(start.tolist(), stop.tolist()):
                digest.update(memoryview(data)[at:a])
                at = b
            digest.update(memoryview(data)[at:])
            rows.append((doc_id.as_py(), data.size, int((stop - start).sum()), len(start), digest.hexdigest(), start.tolist(), stop.tolist()))
        names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "starts", "stops"]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), [
                pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.list_(pa.int64()), pa.list_(pa.int64())])], names)


def repeated_spans(docs: DataFrame) -> DataFrame:
    """What goes from each document when every repeated ``LENGTH``-byte string is removed.

    A string repeats if it also starts earlier: in a document with a smaller id, or earlier in the
    same one; strings are judged on the input. Returns one row per row of ``docs``: ``doc_id,
    n_bytes, n_removed, n_spans, kept_sha256`` and the removed byte ranges as ``starts`` and
    ``stops``. Null texts count as empty. Rows that repeat both id and text count as one document;
    rows with one id and different texts, and rows without an id, are told apart by their text.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("body")).select(
        "doc_id", F.coalesce("doc_id", F.lit(-(1 << 63))).alias("doc"),
        F.hash("body").alias("text"), "body")
    parts = max(1, math.ceil((texts.agg(F.sum(F.octet_length("body"))).first()[0] or 0) / BYTES_PER_PART))
    folder = work_dir(spark, "repeated-spans")

    found = _exchange(texts.select("doc", "text", "body").mapInArrow(_rank_anchors(parts), _FOUND), _settle_anchors, folder)
    pair = F.expr("shiftleft(start, 32) | stop").alias("range")
    ranges = lambda df: df.groupBy("doc", "text").agg(F.collect_list(pair).alias("ranges"))

    mixed = found.filter("kind = 2")
    string_parts = (mixed.agg(F.sum(F.expr("stop - start + 1"))).first()[0] or 0) // STRINGS_PER_PART + 1
    near = may_match(mixed.select(F.col("doc").alias("key")))(F.col("doc"))
    strings = texts.filter(near).join(ranges(mixed), ["doc", "text"])
    more = _exchange(strings.select("doc", "text", "body", "ranges").mapInArrow(_rank_strings(string_parts), _FOUND),
                     _settle_strings, f"{folder}-strings")
    repeats = found.filter("kind = 1").unionByName(more)
    near = may_match(repeats.select(F.col("doc").alias("key")))(F.col("doc"))
    empty = F.array().cast("array<long>")
    cut = texts.filter(near).join(ranges(repeats), ["doc", "text"], "left")
    touched = cut.filter("ranges is not null").select("doc_id", "body", "ranges").mapInArrow(
        _cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, starts array<long>, stops array<long>")
    whole = lambda df: df.select(
        "doc_id", F.octet_length("body").cast("long").alias("n_bytes"), F.lit(0).cast("long").alias("n_removed"),
        F.lit(0).cast("long").alias("n_spans"), F.sha2(F.encode("body", "UTF-8"), 256).alias("kept_sha256"),
        empty.alias("starts"), empty.alias("stops"))
    return touched.unionByName(whole(cut.filter("ranges is null"))).unionByName(whole(texts.filter(~near)))
