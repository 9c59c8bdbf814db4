"""Hop distances and shortest paths by level-synchronous breadth-first search.

The graph is walked undirected, over every edge type. Each BFS level is one
round of DataFrame jobs (Pregel-style, Malewicz et al., SIGMOD 2010):

1. ``adjacency``: distinct ordered pairs (a, b) in both directions with the
   smallest edge type between them, stored once as a table bucketed by
   ``(a, part)``. Every vertex has ``ceil(neighbours / hub_edges)`` parts,
   its rows are spread over them by a hash of ``b``, and a frontier row is
   copied once per part. So no task expands a whole hub, however many edges
   it has. The part count of ``b`` is stored beside it, so frontier rows
   bring their own. Each level joins the frontier to the adjacency on
   ``(a, part)``; only the frontier shuffles (or is broadcast, when adaptive
   execution sees it is small).
2. Frontier rows are ``(origin, node, parts)``, and, when paths are asked
   for, the path so far. Next level = neighbours of the frontier, minus the
   current and previous levels: in an undirected graph a neighbour of level
   d lies at level d-1, d or d+1, so those two levels are the whole visited
   check and the visited set never has to be joined.
3. Among equally short paths to a node, the one whose node-id list is
   smallest (element-wise, binary) wins. All candidates at one level have the
   same length and end in the same node, so the smallest is the smallest
   parent path plus the node: a ``min`` per (origin, node) at every level.
4. Every level is written to the shared work folder and read back. That cuts
   the lineage (a lost executor recomputes one level, not the whole search)
   and gives the planner the real size of the frontier.

The search stops at the hop bound, on an empty frontier, when every
(source, target) pair is found, or, with a limit, after the level at which
the limit is reached (later levels only find longer paths).
"""

from __future__ import annotations

import uuid
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from graphweave.functions.indexing import with_row_index
from graphweave.plans.graph import Graph
from graphweave.session import work_dir

PATH_COLUMNS = ["source", "target", "hops", "nodes", "edge_types"]


# Neighbours per adjacency part.
HUB_EDGES = 100000


def _bucket_count(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def adjacency(g: Graph, folder: str, buckets: int | None = None,
              hub_edges: int = HUB_EDGES, ends: DataFrame | None = None) -> tuple[str, DataFrame]:
    """Store the undirected adjacency; return its table's name and (a, parts) of every vertex in it.

    The table is (a, part, b, b_parts, type), bucketed by ``(a, part)``. When only paths between
    ``ends`` (ids) matter, other vertices with a single neighbour are left out: no such path passes them.
    """
    if hub_edges < 1:
        raise ValueError("hub_edges must be at least 1")
    e = g.edges().select("src", "dst", "type").filter(F.col("src") != F.col("dst"))
    # One row becomes two, so the edges are worked out once; a union would do it for each direction.
    both = e.select(F.inline(F.array(F.struct(F.col("src").alias("a"), F.col("dst").alias("b"), "type"),
                                     F.struct(F.col("dst").alias("a"), F.col("src").alias("b"), "type"))))
    spark = both.sparkSession
    pairs = _store(both.groupBy("a", "b").agg(F.min("type").alias("type")), f"{folder}/pairs")
    degrees = pairs.groupBy("a").agg(F.count(F.lit(1)).alias("n"))
    if ends is not None:
        kept = ends.select(F.col("id").alias("a"), F.lit(True).alias("is_end")).distinct()
        degrees = degrees.join(kept, "a", "left").filter("n > 1 or is_end")
    parts = _store(degrees.select("a", F.ceil(F.col("n") / F.lit(hub_edges)).cast("int").alias("parts")), f"{folder}/parts")
    of_b = parts.select(F.col("a").alias("b"), F.col("parts").alias("b_parts"))
    split = pairs.join(parts, "a").join(of_b, "b").select(
        "a", F.pmod(F.xxhash64("b"), "parts").cast("int").alias("part"), "b", "b_parts", "type"
    )
    n = buckets or _bucket_count(spark)
    table = f"graphweave_adjacency_{uuid.uuid4().hex}"
    (
        # One task per bucket, so one file per bucket.
        split.repartition(n, "a", "part").write.bucketBy(n, "a", "part").sortBy("a", "part")
        .option("path", f"{folder}/adjacency").saveAsTable(table)
    )
    return table, parts


def _store(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _store_counted(df: DataFrame, path: str) -> tuple[DataFrame, int]:
    """Write ``df`` and return it read back with its row count, counted during the write.

    When the input is empty, adaptive execution may replace the plan with an
    empty relation and drop the observed count; the stored rows are then
    counted from the files instead.
    """
    seen = Observation()
    df.observe(seen, F.count(F.lit(1)).alias("rows")).write.parquet(path)
    stored = df.sparkSession.read.parquet(path)
    try:
        rows = seen.get.get("rows")
    except Py4JJavaError:
        rows = None
    return stored, int(rows) if rows is not None else stored.count()


class _Search:
    """State shared by the searches: the adjacency and a work folder.

    As a context manager it drops the adjacency's table definition at the end; levels and
    results are files of their own and stay readable.
    """

    def __init__(self, g: Graph, spark: SparkSession, folder: str | None = None,
                 hub_edges: int = HUB_EDGES, ends: DataFrame | None = None):
        self.spark = spark
        self.folder = folder or work_dir(spark, "bfs")
        self.vertices = g.vertex_index().select("id", "label")
        self.table, self.parts = adjacency(g, self.folder, hub_edges=hub_edges, ends=ends)
        self.adj = spark.table(self.table)

    def __enter__(self) -> _Search:
        return self

    def __exit__(self, *_) -> None:
        self.spark.sql(f"DROP TABLE {self.table}")

    def expand(self, cur: DataFrame) -> DataFrame:
        """Frontier rows joined with their neighbours, in every part of theirs."""
        fanned = cur.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        return fanned.join(
            self.adj, (fanned["node"] == self.adj["a"]) & (fanned["part"] == self.adj["part"])
        )

    def start(self, sources: DataFrame, with_paths: bool, name: str = "level_0") -> DataFrame:
        """Level 0: every source that is a vertex, as its own origin."""
        s = sources.select("id").distinct().join(self.vertices.select("id"), "id", "left_semi").join(
            self.parts.withColumnRenamed("a", "id"), "id", "left"
        )
        cols = [F.col("id").alias("origin"), F.col("id").alias("node"),
                F.coalesce("parts", F.lit(1)).alias("parts")]
        if with_paths:
            cols += [F.array(F.col("id")).alias("nodes"),
                     F.array().cast("array<string>").alias("edge_types")]
        return _store(s.select(*cols), f"{self.folder}/{name}")

    def step(self, cur: DataFrame, prev: DataFrame | None, level: int,
             with_paths: bool) -> tuple[DataFrame, int]:
        """The next level from the current and previous ones, stored, with its size."""
        nxt = self.expand(cur)
        if with_paths:
            nxt = nxt.select(
                "origin", F.col("b").alias("node"), F.col("b_parts").alias("parts"),
                F.concat("nodes", F.array("b")).alias("nodes"),
                F.concat("edge_types", F.array("type")).alias("edge_types"),
            )
        else:
            nxt = nxt.select("origin", F.col("b").alias("node"), F.col("b_parts").alias("parts"))
        seen = cur.select("origin", "node")
        if prev is not None:
            seen = seen.unionAll(prev.select("origin", "node"))
        nxt = nxt.join(seen, ["origin", "node"], "left_anti")
        if with_paths:
            best = nxt.groupBy("origin", "node").agg(
                F.min("parts").alias("parts"), F.min(F.struct("nodes", "edge_types")).alias("p")
            )
            nxt = best.select("origin", "node", "parts", "p.nodes", "p.edge_types")
        else:
            nxt = nxt.distinct()
        return _store_counted(nxt, f"{self.folder}/level_{level}")


def _walk(search: _Search, cur: DataFrame, max_hops: int | None) -> list[DataFrame]:
    """Stored levels 1, 2, ... after ``cur`` as (origin, id, hops), until empty or ``max_hops``."""
    prev = None
    levels = []
    level = 0
    while max_hops is None or level < max_hops:
        level += 1
        nxt, size = search.step(cur, prev, level, with_paths=False)
        if size == 0:
            break
        levels.append(nxt.select("origin", F.col("node").alias("id"), F.lit(level).alias("hops")))
        prev, cur = cur, nxt
    return levels


def hop_distances(g: Graph, sources: DataFrame, max_hops: int | None = None,
                  folder: str | None = None, hub_edges: int = HUB_EDGES) -> DataFrame:
    """(origin, id, hops) for every vertex within ``max_hops`` of a source.

    ``sources`` needs an ``id`` column. Sources themselves are not listed.
    ``max_hops=None`` walks until nothing new is reached.
    """
    spark = sources.sparkSession
    with _Search(g, spark, folder, hub_edges) as search:
        levels = _walk(search, search.start(sources, with_paths=False), max_hops)
    if not levels:
        return spark.createDataFrame([], "origin string, id string, hops int")
    return reduce(lambda a, b: a.unionAll(b), levels)


def shortest_paths(
    g: Graph,
    sources: DataFrame,
    targets: DataFrame,
    max_hops: int,
    limit: int | None = None,
    folder: str | None = None,
    hub_edges: int = HUB_EDGES,
) -> DataFrame:
    """One shortest undirected path per reachable (source, target) pair.

    Columns: source, target, hops, nodes (ids from source to target),
    edge_types (one per step). Pairs with source = target, or farther apart
    than ``max_hops``, give no row. With ``limit``, only the first ``limit``
    rows by (hops, source, target) are returned and the search stops as soon
    as they are known.
    """
    with _Search(g, sources.sparkSession, folder, hub_edges) as search:
        found = _find_paths(search, sources, targets, max_hops, limit)
    if not found:
        return sources.sparkSession.createDataFrame(
            [], "source string, target string, hops int, nodes array<string>, edge_types array<string>"
        )
    out = reduce(lambda a, b: a.unionAll(b), found)
    if limit is not None:
        out = out.orderBy("hops", "source", "target").limit(limit)
    return out


def _find_paths(search: _Search, sources: DataFrame, targets: DataFrame, max_hops: int,
                limit: int | None) -> list[DataFrame]:
    """Stored paths of each level that reaches a target, until all or ``limit`` are found."""
    target_ids = _store(
        targets.select(F.col("id").alias("target")).distinct()
        .join(search.vertices.select(F.col("id").alias("target")), "target", "left_semi"),
        f"{search.folder}/targets",
    )
    cur = search.start(sources, with_paths=True)
    n_sources, n_targets = cur.count(), target_ids.count()
    both = cur.join(target_ids, cur["node"] == target_ids["target"], "left_semi").count()
    wanted = n_sources * n_targets - both
    if wanted and limit is None and n_targets < n_sources:
        return _paths_to_few(search, cur, target_ids.select(F.col("target").alias("id")), max_hops)
    found_parts = []
    found = 0
    prev = None
    for level in range(1, max_hops + 1):
        if wanted == 0 or found >= wanted:
            break
        nxt, size = search.step(cur, prev, level, with_paths=True)
        if size == 0:
            break
        hits, n_hits = _store_counted(
            nxt.join(target_ids, nxt["node"] == target_ids["target"], "left_semi").select(
                F.col("origin").alias("source"), F.col("node").alias("target"),
                F.lit(level).alias("hops"), "nodes", "edge_types",
            ),
            f"{search.folder}/found_{level}",
        )
        found += n_hits
        found_parts.append(hits)
        if limit is not None and found >= limit:
            break
        prev, cur = cur, nxt
    return found_parts


def _paths_to_few(search: _Search, sources: DataFrame, targets: DataFrame, max_hops: int) -> list[DataFrame]:
    """Stored paths from ``sources`` (level 0 with paths) to fewer ``targets``.

    Distances are searched from the targets. Every pair then walks down them, each time to the smallest
    neighbour that is nearer to the target, so it never keeps more than one path.
    """
    ends = search.start(targets, with_paths=False, name="ends")
    levels = [ends.select("origin", F.col("node").alias("id"), F.lit(0).alias("hops")), *_walk(search, ends, max_hops)]
    if len(levels) == 1:
        return []
    reached = reduce(DataFrame.unionAll, levels[1:]).select(F.col("origin").alias("target"), "id", "hops")
    pairs = _store(reached.join(sources.withColumnRenamed("origin", "source"), F.col("id") == F.col("node")).select(
        "source", "target", "hops", "node", "parts", "nodes", "edge_types"), f"{search.folder}/pairs_to_walk")
    walking = pairs.limit(0)
    for left in range(len(levels) - 1, 0, -1):
        nearer = levels[left - 1].select(F.col("origin").alias("end"), "id")
        steps = search.expand(pairs.filter(F.col("hops") == left).unionAll(walking)).join(
            nearer, (F.col("target") == F.col("end")) & (F.col("b") == F.col("id")))
        best = steps.groupBy("source", "target", "hops").agg(F.min(F.struct(
            "b", "b_parts", F.concat("nodes", F.array("b")).alias("nodes"), F.concat("edge_types", F.array("type")).alias("edge_types"))).alias("p"))
        walking = _store(best.select("source", "target", "hops", F.col("p.b").alias("node"), F.col("p.b_parts").alias("parts"),
                                     "p.nodes", "p.edge_types"), f"{search.folder}/walked_{left}")
    return [walking.select(*PATH_COLUMNS)]


def ego_network(g: Graph, centres: DataFrame, hops: int, folder: str | None = None,
                hub_edges: int = HUB_EDGES) -> DataFrame:
    """Edges among the vertices within ``hops`` undirected hops of a centre.

    ``centres`` needs an ``id`` column. Columns: src, src_hops, dst, dst_hops,
    type, where a vertex's hops count from its nearest centre (0 for a
    centre). Parallel edges are kept. The vertex set comes from the bounded
    search and is stored once; the edges are matched to it by two joins,
    which the planner broadcasts when the neighbourhood is small and
    shuffles when it is not.
    """
    with _Search(g, centres.sparkSession, folder, hub_edges) as search:
        start = search.start(centres, with_paths=False)
        levels = [start.select("origin", F.col("node").alias("id"), F.lit(0).alias("hops"))]
        levels += _walk(search, start, hops)
    near = _store(
        reduce(lambda a, b: a.unionAll(b), levels).groupBy("id").agg(F.min("hops").alias("hops")),
        f"{search.folder}/near",
    )
    e = g.edges().select("src", "dst", "type")
    s = near.select(F.col("id").alias("src"), F.col("hops").alias("src_hops"))
    d = near.select(F.col("id").alias("dst"), F.col("hops").alias("dst_hops"))
    return e.join(s, "src").join(d, "dst").select("src", "src_hops", "dst", "dst_hops", "type")


def reach_summary(g: Graph, source: DataFrame, max_hops: int) -> DataFrame:
    """One row per source: reached_within (1..max_hops), reached_all, greatest_distance."""
    d = hop_distances(g, source, None)
    per = d.groupBy(F.col("origin").alias("source")).agg(
        F.count(F.when(F.col("hops") <= max_hops, 1)).alias("reached_within"),
        F.count(F.lit(1)).alias("reached_all"),
        F.max("hops").alias("greatest_distance"),
    )
    return source.select(F.col("id").alias("source")).distinct().join(per, "source", "left").select(
        "source",
        F.coalesce("reached_within", F.lit(0)).cast("bigint").alias("reached_within"),
        F.coalesce("reached_all", F.lit(0)).cast("bigint").alias("reached_all"),
        F.coalesce("greatest_distance", F.lit(0)).cast("int").alias("greatest_distance"),
    )


# Most columns of 64 groups each that share a row in the search between groups.
GROUP_COLUMNS = 8


def _walk_groups(search: _Search, cur: DataFrame, bits: list[str]) -> list[DataFrame]:
    """Stored levels 1, 2, ... after ``cur`` (node, parts, block, *bits), until nothing new is reached.

    A bit stands for a group that reaches the vertex first at that level; a block is as many groups as ``bits`` hold.
    """
    key, none = ["node", "parts", "block"], F.lit(0).cast("long")
    old = [f"old_{x}" for x in bits]
    prev, levels = None, []
    while True:
        seen = cur if prev is None else cur.unionAll(prev)
        heard = search.expand(cur).select(F.col("b").alias("node"), F.col("b_parts").alias("parts"), "block", *bits, *(none.alias(x) for x in old))
        known = seen.select(*key, *(none.alias(x) for x in bits), *(F.col(x).alias(y) for x, y in zip(bits, old)))
        both = heard.unionAll(known).groupBy(*key).agg(*(F.bit_or(x).alias(x) for x in bits + old))
        new = both.select(*key, *(F.col(x).bitwiseAND(F.bitwise_not(y)).alias(x) for x, y in zip(bits, old))).filter(
            reduce(Column.__or__, (F.col(x) != 0 for x in bits)))
        new, size = _store_counted(new, f"{search.folder}/level_{len(levels) + 1}")
        if not size:
            return levels
        levels.append(new)
        prev, cur = cur, new


def group_distances(g: Graph, members: DataFrame, folder: str | None = None, hub_edges: int = HUB_EDGES,
                    columns: int = GROUP_COLUMNS) -> DataFrame:
    """How far the members of each group are from the nearest member of every other group.

    ``members`` needs ``id`` and ``group``. Columns: from_group, to_group, members (those of
    from_group that reach to_group), mean_hops and min_hops over them. One search spreads from each
    group as a whole, and up to 64 * ``columns`` groups share a row for each vertex that they reach.
    """
    spark = members.sparkSession
    folder = folder or work_dir(spark, "bfs")
    members = _store(members.select("id", "group").distinct(), f"{folder}/members")
    with _Search(g, spark, folder, hub_edges, ends=members) as search:
        names = _store(members.filter("`group` is not null").select("group").distinct(), f"{search.folder}/group_names")
        columns = max(1, min(columns, -(-names.count() // 64)))
        bits = [f"bits_{i}" for i in range(columns)]
        # ``word`` numbers the columns of all blocks.
        groups = _store(with_row_index(names, "n").select("group", F.expr("n div 64").alias("word"),
                                                          F.expr("shiftleft(1L, cast(n % 64 as int))").alias("bit")), f"{search.folder}/groups")
        start = members.join(groups, "group").join(search.parts.withColumnRenamed("a", "id"), "id", "left").groupBy(
            F.col("id").alias("node"), F.coalesce("parts", F.lit(1)).alias("parts"), F.expr(f"word div {columns}").alias("block")).agg(
            *(F.coalesce(F.bit_or(F.when(F.col("word") % columns == i, F.col("bit"))), F.lit(0).cast("long")).alias(x) for i, x in enumerate(bits)))
        levels = _walk_groups(search, _store(start, f"{search.folder}/level_0"), bits)
    if not levels:
        return spark.createDataFrame([], "from_group string, to_group string, members bigint, mean_hops double, min_hops int")
    reached = reduce(DataFrame.unionAll, [x.select(F.col("node").alias("id"), "block", *bits, F.lit(i).alias("hops")) for i, x in enumerate(levels, 1)])
    by_word = reached.join(members.withColumnRenamed("group", "from_group"), "id").select(
        "from_group", "hops", "block", F.posexplode(F.array(*bits)).alias("column", "bits")).filter("bits <> 0").select(
        "from_group", "hops", "bits", (F.col("block") * columns + F.col("column")).alias("reached_word"))
    to = groups.select(F.col("group").alias("to_group"), "word", "bit")
    return (
        by_word.join(to, (F.col("reached_word") == F.col("word")) & (F.col("bits").bitwiseAND(F.col("bit")) != 0)).filter("from_group <> to_group")
        .groupBy("from_group", "to_group")
        .agg(F.count(F.lit(1)).alias("members"), F.avg("hops").alias("mean_hops"), F.min("hops").alias("min_hops"))
    )
