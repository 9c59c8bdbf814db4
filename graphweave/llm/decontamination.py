"""Benchmark passages in a corpus, found by greedy string tiling.

Seeds of a few words that a document shares with a benchmark item make the two a candidate pair.
Tiling then marks the longest run of words that both have and that is not marked yet, again and
again, finding runs by Karp-Rabin hashes of all windows of a length. The share of the item under
tiles decides, so that a passage with its sentences in another order is found as well.

The benchmark is the stated query set: it is taken in blocks of bounded size, each sent to all
executors and held against every document in one scan.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphweave.llm.textbytes import Block, Words, mix, powers, text_blocks, words

#: Words of the shortest tile, and the share of an item's words under tiles from which it is a leak.
TILE_WORDS = 5
COVERAGE = 0.6
#: Characters of benchmark text that executors hold at once.
ITEM_CHARS = 32 << 20
_KINDS = np.zeros(256, dtype=np.uint8)  # only letters and digits count
_KINDS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = 1
_FOUND = "doc_id long, item_id long, item_words int, covered_words int, tiles int, longest_tile int, coverage double"


def _sums(hashes: np.ndarray) -> np.ndarray:
    out = np.zeros(len(hashes) + 1, dtype=np.uint64)
    np.cumsum(hashes * powers(len(hashes)), out=out[1:])
    return out


def _windows(sums: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` words."""
    n = max(len(sums) - size, 0)
    return mix((sums[size:] - sums[:n]) * powers(len(sums), inverse=True)[:n])


@dataclass
class Items:
    """A block of benchmark items and, sorted by hash, the place of every seed in them."""

    ids: np.ndarray
    found: Words
    seeds: np.ndarray
    places: np.ndarray


def prepare_items(ids: list[int], texts: list[str | None]) -> Items:
    block = next(text_blocks(pa.array(texts, pa.string()), 1 << 62))
    found = words(block, _KINDS, split_unspaced=True)
    seeds, places = _seeds(found)
    order = np.argsort(seeds, kind="stable")
    return Items(np.array(ids, dtype=np.int64), found, seeds[order], places[order])


def _seeds(found: Words) -> tuple[np.ndarray, np.ndarray]:
    hashes = _windows(_sums(found.hashes), TILE_WORDS)
    text = np.repeat(np.arange(len(found.offsets) - 1), np.diff(found.offsets))
    inside = np.flatnonzero(text[: len(hashes)] == text[TILE_WORDS - 1 :][: len(hashes)])
    return hashes[inside], inside


def tile(item: np.ndarray, text: np.ndarray) -> list[int]:
    """Lengths of the tiles, longest first, that greedily cover what two word sequences share."""
    sums = _sums(item), _sums(text)
    marked = np.zeros(len(item), dtype=bool), np.zeros(len(text), dtype=bool)
    tiles: list[int] = []
    most = min(len(item), len(text))

    def shared(size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        free, hashes = [], []
        for s, m in zip(sums, marked):
            taken = np.concatenate(([0], np.cumsum(m)))
            free.append(np.flatnonzero(taken[size:] == taken[:-size]))
            hashes.append(_windows(s, size)[free[-1]])
        both = np.isin(hashes[0], hashes[1])
        return free[0][both], hashes[0][both], *free[1:], *hashes[1:]

    while most >= TILE_WORDS and len(shared(TILE_WORDS)[0]):
        low, high = TILE_WORDS, most  # runs of every shorter length exist too, so halving finds the longest
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if len(shared(middle)[0]) else (low, middle - 1)
        most = low
        starts, keys, places, hashes = shared(low)
        order = np.argsort(hashes, kind="stable")
        for i, key in zip(starts, keys):
            if marked[0][i : i + low].any():
                continue
            a, b = np.searchsorted(hashes, key, "left", order), np.searchsorted(hashes, key, "right", order)
            for j in places[order[a:b]]:
                if not marked[1][j : j + low].any():
                    marked[0][i : i + low] = marked[1][j : j + low] = True
                    tiles.append(int(low))
                    break
    return tiles


def _leaks(items: Items, block: Block, coverage: float) -> Iterator[tuple]:
    found = words(block, _KINDS, split_unspaced=True)
    seeds, places = _seeds(found)
    if not len(items.seeds) or not len(seeds):
        return
    first = np.searchsorted(items.seeds, seeds, "left")
    hit = items.seeds[np.minimum(first, len(items.seeds) - 1)] == seeds
    first, last = first[hit], np.searchsorted(items.seeds, seeds[hit], "right")
    # Every (text, place in an item) whose seed the text has, once.
    text = np.repeat(np.searchsorted(found.offsets, places[hit], "right") - 1, last - first)
    at = items.places[np.arange(len(text)) + np.repeat(first - np.cumsum(last - first) + last - first, last - first)]
    pairs = np.unique(np.stack([text, at], axis=1), axis=0)
    item = np.searchsorted(items.found.offsets, pairs[:, 1], "right") - 1
    new = np.flatnonzero(np.diff(pairs[:, 0], prepend=-1) | np.diff(item, prepend=-1))
    for a, b in zip(new, [*new[1:], len(pairs)]):
        t, k = pairs[a, 0], item[a]
        begin, end = items.found.offsets[k], items.found.offsets[k + 1]
        # Tiles lie where seeds do, so words under seeds bound the coverage.
        under = np.minimum(np.diff(pairs[a:b, 1], append=end + TILE_WORDS), TILE_WORDS).sum()
        if under < coverage * (end - begin):
            continue
        tiles = tile(items.found.hashes[begin:end], found.hashes[found.offsets[t] : found.offsets[t + 1]])
        if sum(tiles) >= coverage * (end - begin):
            yield (block.first_row + t, items.ids[k], end - begin, sum(tiles), len(tiles), tiles[0], sum(tiles) / (end - begin))


def _scan(docs: DataFrame, items: Items, coverage: float) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(items)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [x.split()[0] for x in _FOUND.split(", ")]
        types = [pa.int64(), pa.int64(), *[pa.int32()] * 4, pa.float64()]
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                if rows := list(_leaks(shared.value, block, coverage)):
                    row, *rest = zip(*rows)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(row)), *(pa.array(x, t) for x, t in zip(rest, types[1:]))], names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, _FOUND)


def _item_blocks(benchmark: DataFrame) -> Iterator[Items]:
    """All benchmark items, as many at a time as executors hold at once."""
    ids, texts, chars = [], [], 0
    for row in benchmark.select(F.col("item_id").cast("long"), "text").toLocalIterator():
        ids.append(-1 if row[0] is None else row[0])
        texts.append(row[1])
        chars += len(row[1] or "")
        if chars >= ITEM_CHARS:
            yield prepare_items(ids, texts)
            ids, texts, chars = [], [], 0
    yield prepare_items(ids or [-1], texts or [None])


def contaminated(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """Each pair of a document and a benchmark item of which at least ``coverage`` is in it.

    Case, punctuation and white space are ignored; in scripts that put no spaces between words,
    every character counts as one. Null and empty texts, and items of fewer than ``TILE_WORDS``
    words, match nothing. Repeated rows give repeated pairs.
    """
    return reduce(DataFrame.unionAll, [_scan(docs, items, coverage) for items in _item_blocks(benchmark)])


def without_contaminated(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """``docs`` without the rows that hold a benchmark item; each row is judged by its own text."""
    for items in _item_blocks(benchmark):
        docs = docs.filter(~_holds_item(docs, items, coverage)(F.col("text")))
    return docs


def _holds_item(docs: DataFrame, items: Items, coverage: float):
    shared = docs.sparkSession.sparkContext.broadcast(items)

    def judge(texts: pa.Array) -> pa.Array:
        found = np.zeros(len(texts), dtype=bool)
        for block in text_blocks(texts):
            found[[row for row, *_ in _leaks(shared.value, block, coverage)]] = True
        return pa.array(found)

    judge.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(judge, "boolean")
