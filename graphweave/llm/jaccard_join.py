"""Documents linked by the Jaccard similarity of their word shingles, exactly and at scale.

Two sets can only be similar if they share one of their rarest shingles, so each set is put on the
lists of a prefix of its shingles, rarest first. Two relations save most of the work on the lists:

* a list is in order of size, and blocks of it are skipped whose sizes, or whose places in their
  sets, leave too little room for the needed overlap;
* on a long list, the sets are first held against one member only. Sets that it turns out to
  connect need no further comparison with each other: their answers follow from its answers. Each
  set left over is then tried with the one that is most like it by their bit maps, and only sets
  that are still in different components after that are compared with all others.

A pair that passes is held against bit maps of both sets, which bound the overlap from above, and
what is left is counted on the full sets. Equal sets are one set throughout.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphweave.llm.batch_size import text_batches
from graphweave.llm.key_filters import filter_of, without_ids
from graphweave.llm.textbytes import Block, distinct_shingles, mix, text_blocks
from graphweave.plans.components import component_links
from graphweave.session import work_dir

SHINGLE_WORDS = 5
#: Sets link when 100 * intersection >= SIMILARITY * union.
SIMILARITY = 75
#: Shingles that a task counts at once, and how often one must occur among them to be reported.
COUNTED = 1 << 19
OFTEN = 4
#: The most frequent shingles, which all tasks put last. Any choice gives the same links.
FREQUENT = 1 << 20
#: Lists longer than this are first held against one member only.
SHORT_LIST = 8
#: Shingles whose lists one partition holds.
ENTRIES_PER_PART = 1 << 19
_ENTRY = np.dtype([("shingle", "u8"), ("set", "i8"), ("size", "u4"), ("place", "u4")])
_PAIRS = "kind int, a long, b long, shingle long, size int, place int"


def needed(total: np.ndarray) -> np.ndarray:
    """The smallest overlap that links two sets whose sizes add up to ``total``."""
    return -(-total * SIMILARITY // (100 + SIMILARITY))


def set_bits(values: np.ndarray) -> bytes:
    """A bit map about twice as wide as the set is large: parity of the shingles at each bit."""
    width = 64 << max(0, int(len(values) - 1).bit_length() - 5)
    return np.packbits(np.bincount((values % np.uint64(width)).astype(np.int64), minlength=width) & 1).tobytes()


def least_difference(a: bytes, b: bytes) -> int:
    """A lower bound of the number of shingles in only one of two sets, from their bit maps."""
    x, y = sorted((np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)), key=len)
    while len(y) > len(x):  # halves of a wider map, one on the other, are the narrower map
        y = y[: len(y) // 2] ^ y[len(y) // 2 :]
    return int(np.bitwise_count(x ^ y).sum())


class BitMaps:
    """The bit maps of some sets, to hold one against many; the widest are folded to ``WIDEST`` bytes."""

    WIDEST = 512

    def __init__(self, maps: pa.Array):
        maps = [np.frombuffer(x.as_buffer(), np.uint8) for x in maps]
        self.width = np.array([min(len(x), self.WIDEST) for x in maps], dtype=np.int64)
        self.folded: dict[int, np.ndarray] = {}
        for width in np.unique(self.width).tolist():
            self.folded[width] = np.zeros((len(maps), width), dtype=np.uint8)
            for i in np.flatnonzero(self.width >= width):
                self.folded[width][i] = np.bitwise_xor.reduce(maps[i].reshape(-1, width), axis=0)

    def least_differences(self, i: int, others: np.ndarray) -> np.ndarray:
        """As ``least_difference``, of set ``i`` and each of ``others``."""
        out, common = np.zeros(len(others), dtype=np.int64), np.minimum(self.width[i], self.width[others])
        for width in np.unique(common).tolist():
            at, maps = common == width, self.folded[width]
            out[at] = np.bitwise_count(maps[others[at]] ^ maps[i]).sum(axis=1, dtype=np.int64)
        return out


def _set_ids(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One number for each set, the same for equal sets; 0 for the empty set."""
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(mix(values + np.uint64(1)), out=sums[1:])
    n = np.diff(offsets)
    return np.where(n > 0, mix(sums[offsets[1:]] - sums[offsets[:-1]] + n.astype(np.uint64)), np.uint64(0)).view(np.int64)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's set, and shingles that are frequent in the documents of a task."""
    waiting, n = [], 0

    def often() -> pa.RecordBatch:
        values, times = np.unique(np.concatenate(waiting), return_counts=True)
        values, times = values[times >= OFTEN].view(np.int64), times[times >= OFTEN]
        m = len(values)
        return pa.RecordBatch.from_arrays(
            [np.ones(m, np.int32), pa.nulls(m, pa.int64()), pa.nulls(m, pa.int64()), values, times, pa.nulls(m, pa.binary())],
            names=["kind", "doc_id", "key", "set", "n", "bits"])

    for batch in batches:
        for block in text_blocks(batch.column(1)):
            values, offsets = distinct_shingles(block, SHINGLE_WORDS)
            rows = len(block)
            bits = [set_bits(values[a:b]) if b > a else None for a, b in zip(offsets, offsets[1:])]
            yield pa.RecordBatch.from_arrays(
                [np.zeros(rows, np.int32), *(batch.column(i).slice(block.first_row, rows) for i in (0, 2)), _set_ids(values, offsets),
                 np.diff(offsets), pa.array(bits, pa.binary())], names=["kind", "doc_id", "key", "set", "n", "bits"])
            waiting.append(values)
            n += len(values)
            if n >= COUNTED:
                yield often()
                waiting, n = [], 0
    if waiting:
        yield often()


def _prefixes(block: Block, frequent: np.ndarray, ranks: np.ndarray, seen: set[int]) -> np.ndarray:
    """List entries for the rarest shingles of each set that the task has not met yet."""
    values, offsets = distinct_shingles(block, SHINGLE_WORDS)
    n, sets = np.diff(offsets), _set_ids(values, offsets)
    fresh = np.zeros(len(n), dtype=bool)
    for i, s in enumerate(sets.tolist()):
        if s and s not in seen:
            seen.add(s)
            fresh[i] = True
    owner = np.repeat(np.arange(len(n)), n)
    keep = fresh[owner]
    values, owner = values[keep], owner[keep]
    rank = np.zeros(len(values), dtype=np.int64)
    if len(frequent):
        at = np.minimum(np.searchsorted(frequent, values), len(frequent) - 1)
        rank = np.where(frequent[at] == values, ranks[at], 0)
    if rank.any():
        order = np.lexsort((values, rank, owner))
        values, owner = values[order], owner[order]
    place = np.arange(len(values)) - np.searchsorted(owner, np.arange(len(n)))[owner]
    size = n[owner]
    keep = place <= size - -(-size * SIMILARITY // 100)
    out = np.zeros(int(keep.sum()), dtype=_ENTRY)
    out["shingle"], out["set"], out["size"], out["place"] = values[keep], sets[owner[keep]], size[keep], place[keep]
    return out


def _index(parts: int, shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, ranks = shared.value
        seen: set[int] = set()
        waiting, n = [], 0

        def lists() -> pa.RecordBatch:
            entries = np.concatenate(waiting)
            part = (entries["shingle"] % np.uint64(parts)).astype(np.int32)
            order = np.argsort(part, kind="stable")
            there, begin = np.unique(part[order], return_index=True)
            packed = [x.tobytes() for x in np.split(entries[order], begin[1:])] if len(entries) else []
            return pa.RecordBatch.from_arrays([there, pa.array(packed, pa.binary())], names=["part", "entries"])

        for batch in batches:
            for block in text_blocks(batch.column(0)):
                waiting.append(_prefixes(block, frequent, ranks, seen))
                n += len(waiting[-1])
                if n >= ENTRIES_PER_PART:
                    yield lists()
                    waiting, n = [], 0
                    seen.clear()  # a set met again is only listed twice
        if waiting:
            yield lists()

    return run


def _room(size: np.ndarray, place: np.ndarray, i: int, others: np.ndarray) -> np.ndarray:
    """Which of ``others`` (indices in the list) could overlap enough with entry ``i``."""
    n, at = size[others], place[others]
    most = np.minimum(size[i] - place[i], n - at) + np.minimum(place[i], at)
    return others[most >= needed(size[i] + n)]


def _list_pairs(entries: np.ndarray, component: np.ndarray, maps: BitMaps | None, closest: bool) -> Iterator[np.ndarray]:
    """Pairs worth a look on one list that is sorted by size.

    A long list without ``maps`` gives the pairs of one member. With ``closest``, sets outside the
    largest component give one pair each, and count as connected by it for the rest of the list.
    """
    size, place = entries["size"].astype(np.int64), entries["place"].astype(np.int64)
    begins = np.searchsorted(size, -(-size * SIMILARITY // 100))  # before, all sets are too small
    ends = np.searchsorted(size, size * 100 // SIMILARITY, "right")  # beyond, too large
    if len(entries) > SHORT_LIST and maps is None:
        first = int(np.argmin(mix(entries["set"].astype(np.uint64))))
        others = _room(size, place, first, np.arange(begins[first], ends[first]))
        yield np.stack([np.full(len(others), first), others], axis=1)
        return
    _, group, members = np.unique(component, return_inverse=True, return_counts=True)
    outside = group != np.argmax(members)
    for i in np.flatnonzero(outside):
        others = np.arange(begins[i], ends[i])
        wanted = component[others] != component[i]
        if not closest:  # a pair of two sets outside is met from both sides
            wanted &= ~outside[others] | (others > i)
        others = _room(size, place, i, others[wanted])
        if maps is not None and len(others):
            total, apart = size[i] + size[others], maps.least_differences(i, others)
            fits = apart <= total - 2 * needed(total)
            others, share = others[fits], apart[fits] / total[fits]
            if closest and len(others):
                others = others[[np.argmin(share)]]
                component[component == component[i]] = component[others[0]]
        if len(others):
            yield np.stack([np.full(len(others), i), others], axis=1)


def _pairs_of(entries: np.ndarray, component: np.ndarray, maps: pa.Array | None = None,
              closest: bool = False) -> Iterator[pa.RecordBatch]:
    """Pairs to compare, and the entries of long lists that wait for ``component`` and ``maps``."""
    order = np.lexsort((entries["set"], entries["size"], entries["shingle"]))
    entries, component = entries[order], component[order]
    new = np.ones(len(entries), dtype=bool)
    new[1:] = (entries["shingle"][1:] != entries["shingle"][:-1]) | (entries["set"][1:] != entries["set"][:-1])
    entries, component, order = entries[new], component[new], order[new]
    begin = np.flatnonzero(np.concatenate(([True], entries["shingle"][1:] != entries["shingle"][:-1]))) if len(entries) else np.zeros(0, int)
    end = np.append(begin[1:], len(entries))
    found, n = [], 0

    def batch() -> pa.RecordBatch:
        pairs = np.unique(np.concatenate(found), axis=0)
        pairs = pairs[pairs[:, 0] != pairs[:, 1]]
        m = len(pairs)
        return pa.RecordBatch.from_arrays(
            [np.zeros(m, np.int32), pairs[:, 0].copy(), pairs[:, 1].copy(), pa.nulls(m, pa.int64()), pa.nulls(m, pa.int32()), pa.nulls(m, pa.int32())],
            names=["kind", "a", "b", "shingle", "size", "place"])

    shared = end - begin > 1
    for a, b in zip(begin[shared], end[shared]):
        part = entries[a:b]
        of_list = None if maps is None else BitMaps(maps.take(pa.array(order[a:b])))
        for pairs in _list_pairs(part, component[a:b], of_list, closest):
            found.append(np.sort(part["set"][pairs], axis=1))
            n += len(pairs)
            if n >= 1 << 20:
                yield batch()
                found, n = [], 0
        if b - a > SHORT_LIST and maps is None:
            m = b - a
            yield pa.RecordBatch.from_arrays(
                [np.ones(m, np.int32), np.ascontiguousarray(part["set"]), pa.nulls(m, pa.int64()), part["shingle"].astype(np.int64),
                 part["size"].astype(np.int32), part["place"].astype(np.int32)], names=["kind", "a", "b", "shingle", "size", "place"])
    if found:
        yield batch()


def _as_table(batches: Iterator[pa.RecordBatch]) -> pa.Table:
    schema = pa.schema([("kind", pa.int32()), ("a", pa.int64()), ("b", pa.int64()), ("shingle", pa.int64()), ("size", pa.int32()), ("place", pa.int32())])
    return pa.Table.from_batches(list(batches), schema)


def _first_pairs(table: pa.Table) -> pa.Table:
    entries = np.concatenate([np.frombuffer(x.as_buffer(), dtype=_ENTRY) for x in table.column("entries")])
    return _as_table(_pairs_of(entries, np.arange(len(entries))))


def _later_pairs(closest: bool):
    def run(table: pa.Table) -> pa.Table:
        entries = np.zeros(len(table), dtype=_ENTRY)
        for name, column in (("set", "a"), ("size", "size"), ("place", "place")):
            entries[name] = table.column(column).to_numpy()
        entries["shingle"] = table.column("shingle").to_numpy().view(np.uint64)
        component, bits = table.column("component").to_numpy(), table.column("bits").combine_chunks()
        return _as_table(_pairs_of(entries, component, bits, closest))

    return run


def _sets(wanted):
    """Each wanted text's set, under the number that the text itself gives it.

    One worker looks up the keys and reads the texts; a filter before it would need a second one.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1)
            if wanted.value is not None:
                texts = texts.filter(pa.array(wanted.value.has(batch.column(0).to_numpy())))
            for block in text_blocks(texts):
                values, offsets = distinct_shingles(block, SHINGLE_WORDS)
                sets = [values[a:b].tobytes() for a, b in zip(offsets, offsets[1:])]
                yield pa.RecordBatch.from_arrays([_set_ids(values, offsets), pa.array(sets, pa.binary())], names=["set", "shingles"])

    return run


def _may_link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose bit maps leave room for the needed overlap."""
    for batch in batches:
        a, b, na, nb, bits_a, bits_b = (batch.column(i) for i in range(6))
        total = na.to_numpy() + nb.to_numpy()
        most = total - 2 * needed(total)
        apart = np.array([least_difference(x.as_buffer(), y.as_buffer()) for x, y in zip(bits_a, bits_b)], dtype=np.int64)
        yield pa.RecordBatch.from_arrays([a, b], names=["a", "b"]).filter(pa.array(apart <= most))


def _linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose full sets overlap enough."""
    for batch in batches:
        a, b = ([np.frombuffer(x.as_buffer(), np.uint64) for x in batch.column(i)] for i in (2, 3))
        both = np.array([len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(a, b)], dtype=np.int64)
        union = np.array([len(x) + len(y) for x, y in zip(a, b)], dtype=np.int64) - both
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], names=["src", "dst"]).filter(
            pa.array(100 * both >= SIMILARITY * union))


def _stored(df: DataFrame, path: str, schema: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(schema).parquet(path)


def similar_documents(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs``.

    ``component_id`` is the smallest id that links lead to, the row's own included. Texts of fewer
    than ``SHINGLE_WORDS`` words are one shingle; null texts and texts without words have none and
    link with nothing. Rows that repeat an id keep a row each; a null id is in no one's component.
    """
    with text_batches(docs.sparkSession):
        return _similar_documents(docs)


def _similar_documents(docs: DataFrame) -> DataFrame:
    spark = docs.sparkSession
    folder = work_dir(spark, "similar-documents")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    # Ids may be null or shared, so a row is found again by its id and text.
    texts = texts.withColumn("key", F.xxhash64("doc_id", "text"))
    schema = "kind int, doc_id long, key long, set long, n long, bits binary"
    texts.mapInArrow(_describe, schema).write.partitionBy("kind").parquet(f"{folder}/described")
    described = spark.read.schema(schema).parquet(f"{folder}/described")
    rows = described.filter("kind = 0")
    often = (described.filter("kind = 1").groupBy("set").agg(F.sum("n").alias("n"))
             .orderBy(F.desc("n"), "set").limit(FREQUENT).toPandas())
    frequent = often["set"].to_numpy(dtype=np.int64).view(np.uint64)
    order = np.argsort(frequent)
    shared = spark.sparkContext.broadcast((frequent[order], often["n"].to_numpy(dtype=np.int64)[order]))

    prefixes = rows.agg(F.sum(F.expr("n div 4 + 1"))).first()[0] or 0
    parts = int(prefixes // ENTRIES_PER_PART) + 1
    (texts.select("text").mapInArrow(_index(parts, shared), "part int, entries binary")
     .groupBy("part").applyInArrow(_first_pairs, _PAIRS).write.partitionBy("kind").parquet(f"{folder}/pairs"))
    found = spark.read.schema(_PAIRS).parquet(f"{folder}/pairs")
    sets = rows.filter("n > 0").groupBy("set").agg(F.min(F.struct(F.coalesce("doc_id", F.lit(0)), "n", "bits")).alias("x")).select(
        "set", F.col("x.n").alias("n"), F.col("x.bits").alias("bits"))

    def links(pairs: DataFrame, path: str) -> DataFrame:
        a = sets.select(F.col("set").alias("a"), F.col("n").alias("na"), F.col("bits").alias("bits_a"))
        b = sets.select(F.col("set").alias("b"), F.col("n").alias("nb"), F.col("bits").alias("bits_b"))
        close = _stored(pairs.select("a", "b").distinct().join(a, "a").join(b, "b")
                        .select("a", "b", "na", "nb", "bits_a", "bits_b").mapInArrow(_may_link, "a long, b long"),
                        f"{path}/close", "a long, b long")
        involved = close.select(F.explode(F.array("a", "b")).alias("set")).distinct()
        one = (rows.filter("n > 0").join(involved, "set", "left_semi").groupBy("set")
               .agg(F.min("key").alias("key")))
        wanted = spark.sparkContext.broadcast(filter_of(_stored(one, f"{path}/chosen", "set long, key long")))
        full = _stored(texts.select("key", "text").mapInArrow(_sets(wanted), "set long, shingles binary")
                       .dropDuplicates(["set"]), f"{path}/sets", "set long, shingles binary")
        left, right = (full.select(F.col("set").alias(x), F.col("shingles").alias(f"shingles_{x}")) for x in "ab")
        return _stored(close.join(left, "a").join(right, "b").select("a", "b", "shingles_a", "shingles_b")
                       .mapInArrow(_linked, "src long, dst long"), f"{path}/links", "src long, dst long")

    def components(linked: DataFrame, path: str) -> DataFrame:
        return component_links(linked, f"{path}/components").select(F.col("hi").alias("a"), "lo")

    linked = links(found.filter("kind = 0"), f"{folder}/first")
    tree = components(linked, f"{folder}/first")
    for step in ("closest", "others"):
        waiting = (found.filter("kind = 1").select("a", "shingle", "size", "place").join(tree, "a", "left")
                   .withColumn("component", F.coalesce("lo", "a")).drop("lo"))
        open_lists = (waiting.groupBy("shingle").agg((F.min("component") != F.max("component")).alias("open"))
                      .filter("open").select("shingle"))
        pairs = (waiting.join(open_lists, "shingle").join(sets.select(F.col("set").alias("a"), "bits"), "a")
                 .withColumn("part", F.pmod("shingle", F.lit(parts)))
                 .groupBy("part").applyInArrow(_later_pairs(step == "closest"), _PAIRS))
        pairs = _stored(pairs.select("a", "b"), f"{folder}/{step}/pairs", "a long, b long")
        if pairs.isEmpty():  # no set has a possible partner in another component
            break
        linked = tree.select(F.col("a").alias("src"), F.col("lo").alias("dst")).unionByName(links(pairs, f"{folder}/{step}"))
        tree = components(linked, f"{folder}/{step}")
    placed = rows.join(tree.withColumnRenamed("a", "set"), "set", "left").withColumn("group", F.coalesce("lo", "set"))
    smallest = placed.filter("n > 0").groupBy("group").agg(F.min("doc_id").alias("smallest"))
    return (placed.join(smallest, "group", "left")
            .select("doc_id", F.col("n").alias("n_shingles"),
                    F.when((F.col("n") > 0) & F.col("doc_id").isNotNull(), F.col("smallest")).otherwise(F.col("doc_id")).alias("component_id")))


def without_similar_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with the row of the smallest id of each component; rows that link with none stay."""
    placed = similar_documents(docs.select("doc_id", "text"))
    gone = placed.groupBy("doc_id").agg(F.min(F.col("doc_id") != F.col("component_id")).alias("gone")).filter("gone")
    return without_ids(docs, _stored(gone.select("doc_id"), work_dir(docs.sparkSession, "similar-gone"), "doc_id long"))
