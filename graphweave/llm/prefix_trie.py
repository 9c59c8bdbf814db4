"""A trie of conversations by their turns, to see which openings many of them share.

The trie is built as a burst trie. At first one container under the root holds every different
conversation. A container with more than ``CONTAINER`` of them bursts: its head becomes a node of
its own, and what was in it goes to new containers by the next turn. Once none is too large, each is
sorted and swept into nodes by one task; many small containers share a task. Burst heads then get
their figures from the containers below them.

Conversations that are alike throughout are one entry from the start, so copies never fill a
container. Turns are known by 128 bits of hash and the length of their text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphweave.session import work_dir

#: Different conversations that one container may hold. Heads that burst in a round are sent to all
#: executors; there is at most one for so many conversations.
CONTAINER = 1 << 13
TURNS = "array<struct<id: binary, size: long>>"
_NODES = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
          "saved_bytes long, ends_sha256 string, path array<binary>, path_sizes array<long>")
_NO_ENDS = hashlib.sha256(b"").hexdigest()
_ROWS = 1 << 13


def gather_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id, turns`` from ``conv_id, turn, role, text`` rows, for ``prefix_trie``.

    Turns are in order of ``turn``, null first, then of role and text. Null roles and texts count as
    empty. Repeated rows are turns each; rows without a ``conv_id`` are in no conversation.
    """
    role, text = (F.coalesce(F.col(x).cast("string"), F.lit("")).alias(x) for x in ("role", "text"))
    said = F.sort_array(F.collect_list(F.struct("turn", role, text)))
    return turns.filter("conv_id is not null").groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(
        F.transform(said, lambda t: F.struct(
            F.unhex(F.md5(F.concat(F.octet_length(t["role"]).cast("string"), F.lit(":"), t["role"], t["text"]))).alias("id"),
            F.octet_length(t["text"]).cast("long").alias("size"))).alias("turns"))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Conversations that are alike as one row, from lists of their ids that come in order."""
    rows, open_key, state = [], None, None

    def done() -> None:
        if open_key is not None:
            rows.append((open_key, state[0], state[1], state[2].hexdigest()))

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), [pa.binary(), pa.int64(), pa.int64(), pa.string()])],
                                          names=["key", "n", "first", "ends"])

    for part in batches:
        for key, n, first, ids in zip(*(part.column(i).to_pylist() for i in range(4))):
            if key != open_key:
                done()
                open_key, state = key, [0, first, hashlib.sha256()]
            else:
                state[2].update(b",")
            state[0] += n
            state[2].update(ids.encode())
        if len(rows) >= _ROWS:
            yield batch()
            rows = []
    done()
    if rows:
        yield batch()


class _Container:
    """Nodes under one head, filled from sorted conversations."""

    def __init__(self, path: list[bytes], sizes: list[int], skip: int):
        self.path, self.sizes, self.skip = path, sizes, skip
        self.nodes: list[list] = []  # first, depth, parent's index, members, children, leaves, saved, ends, size of the last text
        self.open: list[int] = []
        self.ids: list[bytes] = []

    def _push(self, depth: int, size: int) -> None:
        self.nodes.append([None, depth, self.open[-1] if self.open else None, 0, 0, 0, 0, _NO_ENDS, size])
        self.open.append(len(self.nodes) - 1)

    def _pop(self) -> None:
        first, _, parent, n, children, leaves, saved, _, size = node = self.nodes[self.open.pop()]
        node[5] = leaves = leaves or int(not children)
        node[6] = saved = saved + (n - 1) * size
        if parent is not None:
            above = self.nodes[parent]
            above[0] = first if above[0] is None else min(above[0], first)
            above[3] += n
            above[4] += 1
            above[5] += leaves
            above[6] += saved

    def add(self, ids: list[bytes], sizes: list[int], n: int, first: int, ends: str) -> None:
        if not self.open:
            self._push(self.skip, sizes[self.skip - 1] if self.skip else 0)
            shared = self.skip
        else:
            shared = self.skip
            while shared < min(len(ids), len(self.ids)) and ids[shared] == self.ids[shared]:
                shared += 1
            while len(self.open) > shared - self.skip + 1:
                self._pop()
        for depth in range(shared, len(ids)):
            self._push(depth + 1, sizes[depth])
        node = self.nodes[self.open[-1]]
        node[0], node[3], node[7] = first if node[0] is None else min(node[0], first), node[3] + n, ends
        self.ids = ids

    def rows(self) -> Iterator[tuple]:
        while self.open:
            self._pop()
        for first, depth, parent, n, children, leaves, saved, ends, _ in self.nodes:
            top = parent is None
            yield (first, depth, None if top else self.nodes[parent][0], n, children, leaves, saved, ends,
                   self.path if top else None, self.sizes if top else None)


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of every container; its conversations come sorted, one after another."""
    types = [*[pa.int64()] * 7, pa.string(), pa.list_(pa.binary()), pa.list_(pa.int64())]
    names = [x.split()[0] for x in _NODES.split(", ")]
    head, container, rows = None, None, []

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)], names)

    for part in batches:
        for row in zip(*(part.column(i) for i in range(part.num_columns))):
            if container is None or row[0].as_py() != head:
                rows += container.rows() if container else []
                if len(rows) >= _ROWS:
                    yield batch()
                    rows = []
                head, path = row[0].as_py(), row[1].as_py()
                container = _Container(path, row[2].as_py(), len(path))
            container.add(*(x.as_py() for x in row[3:]))
    rows += container.rows() if container else []
    if rows:
        yield batch()


def _next(head, turn):
    return F.unhex(F.md5(F.concat(head, turn)))


def _entries(conversations: DataFrame, folder: str) -> DataFrame:
    """Each different conversation once, with its number, its smallest id and the digest of all ids."""
    spark = conversations.sparkSession
    ids = F.transform("turns", lambda t: t["id"])
    key = F.aggregate(ids, F.lit(b""), _next)
    members = conversations.filter("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), key.alias("key"), ids.alias("ids"),
        F.transform("turns", lambda t: t["size"].cast("long")).alias("sizes"))
    members.write.parquet(f"{folder}/members")
    members = spark.read.schema(members.schema).parquet(f"{folder}/members")
    # Ids go in blocks, so that not even a third of all conversations, if alike, meets in one list.
    blocks = members.groupBy("key", F.shiftright("conv_id", 16).alias("block")).agg(
        F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("first"),
        F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda x: x.cast("string")), ",").alias("members"))
    alike = (blocks.repartition("key").sortWithinPartitions("key", "block").select("key", "n", "first", "members")
             .mapInArrow(_digests, "key binary, n long, first long, ends string"))
    return members.select("key", "ids", "sizes").dropDuplicates(["key"]).join(alike, "key").drop("key")


def _burst(entries: DataFrame, folder: str, limit: int) -> DataFrame:
    """Entries with their container's head, and ends of conversations at heads that burst (``head`` null)."""
    spark = entries.sparkSession
    entries = entries.select(F.lit(b"").alias("head"), F.array().cast("array<binary>").alias("path"),
                             F.array().cast("array<long>").alias("path_sizes"), "*")
    schema, depth = entries.schema, 0
    entries.write.parquet(f"{folder}/0")
    waiting, settled = spark.read.schema(schema).parquet(f"{folder}/0"), []
    while True:
        large = waiting.groupBy("head").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > limit).select("head")
        large.write.parquet(f"{folder}/large-{depth}")
        large = spark.read.schema("head binary").parquet(f"{folder}/large-{depth}")
        if large.isEmpty():
            return reduce(DataFrame.unionAll, [*settled, waiting])
        settled.append(waiting.join(F.broadcast(large), "head", "left_anti"))
        bursting = waiting.join(F.broadcast(large), "head", "left_semi").withColumns({
            "path": F.concat("path", F.array("head")),
            "path_sizes": F.concat("path_sizes", F.array(F.element_at("sizes", depth) if depth else F.lit(0).cast("long"))),
            "head": F.when(F.size("ids") > depth, _next(F.col("head"), F.get("ids", F.lit(depth))))})
        depth += 1
        bursting.select(*schema.names).write.parquet(f"{folder}/{depth}")
        moved = spark.read.schema(schema).parquet(f"{folder}/{depth}")
        settled.append(moved.filter("head is null"))
        waiting = moved.filter("head is not null")


def prefix_trie(conversations: DataFrame, container: int = CONTAINER) -> DataFrame:
    """The nodes of the trie of ``conv_id, turns`` rows; see ``gather_conversations``.

    A node stands for the conversations that start with the same turns; the root, without any, for
    all of them. Returns for each: ``conv_id``, the smallest id among them; ``depth``, the number of
    turns; ``parent_conv_id``; ``n_convs``; ``n_children``; ``n_leaves`` below it, itself included;
    ``saved_bytes``, what storing shared turns once saves in its subtree; and ``ends_sha256``, the
    digest of the ids, in order and joined by commas, of the conversations that end there.

    Rows that repeat an id are conversations each; rows without an id are left out. Without
    conversations there is no root.
    """
    spark = conversations.sparkSession
    folder = work_dir(spark, "prefix-trie")
    entries = _burst(_entries(conversations, folder), f"{folder}/burst", container)
    swept = (entries.filter("head is not null").repartition("head").sortWithinPartitions("head", "ids")
             .select("head", "path", "path_sizes", "ids", "sizes", "n", "first", "ends").mapInArrow(_sweep, _NODES))
    swept.write.parquet(f"{folder}/nodes")
    nodes = spark.read.schema(_NODES).parquet(f"{folder}/nodes")

    # What containers, and conversations that end at burst heads, add to every head above them.
    below = nodes.filter("size(path) > 0").select(
        "path", "path_sizes", F.col("conv_id").alias("first"), F.col("n_convs").alias("n"), "n_leaves", "saved_bytes",
        F.lit(None).cast("string").alias("ends")).unionAll(
        entries.filter("head is null").select("path", "path_sizes", "first", "n", F.lit(0), F.lit(0), "ends"))
    at = F.col("level") == F.size("path")
    heads = (below.withColumn("level", F.explode(F.sequence(F.lit(1), F.size("path"))))
             .groupBy(F.slice("path", 1, F.col("level")).alias("path"), F.get("path_sizes", F.col("level") - 1).alias("size"))
             .agg(F.min("first").alias("first"), F.sum("n").alias("n"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_bytes").alias("saved"),
                  F.max(F.when(at, F.col("ends"))).alias("ends"), F.count(F.when(at & F.col("ends").isNull(), 1)).alias("containers"))
             .withColumns({"head": F.element_at("path", -1), "parent": F.get("path", F.size("path") - 2), "own": (F.col("n") - 1) * F.col("size")}))
    heads.write.parquet(f"{folder}/heads")
    heads = spark.read.schema(heads.schema).parquet(f"{folder}/heads")
    firsts = heads.select(F.col("head").alias("parent"), F.col("first").alias("parent_conv_id"))
    owns = heads.select(F.explode("path").alias("head"), "own").groupBy("head").agg(F.sum("own").alias("owns"))
    bursts = heads.filter("parent is not null").groupBy(F.col("parent").alias("head")).agg(F.count(F.lit(1)).alias("bursts"))
    of_heads = heads.join(owns, "head").join(bursts, "head", "left").join(firsts, "parent", "left").select(
        F.col("first").alias("conv_id"), (F.size("path") - 1).cast("long").alias("depth"), "parent_conv_id", F.col("n").alias("n_convs"),
        (F.col("containers") + F.coalesce("bursts", F.lit(0))).alias("n_children"), "n_leaves",
        (F.col("saved") + F.col("owns")).alias("saved_bytes"), F.coalesce("ends", F.lit(_NO_ENDS)).alias("ends_sha256"))
    columns = of_heads.columns
    tops = nodes.filter("size(path) > 0").drop("parent_conv_id").withColumn("parent", F.element_at("path", -1)).join(
        F.broadcast(firsts), "parent").select(*columns)
    return nodes.filter("path is null or size(path) = 0").select(*columns).unionAll(tops).unionAll(of_heads)
