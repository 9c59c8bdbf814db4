"""Suggestions, spread styles, closeness and bridge performers against plain Python answers."""

from __future__ import annotations

import math
import os
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from graphweave.jobs import network
from graphweave.jobs.common import graph
from graphweave.plans import bridges, neighbours, paths
from graphweave.plans.closeness import closeness
from graphweave.plans.graph import EdgeDefinition, Graph
from test_path_jobs import distances


def random_graph(spark, seed, n, m, hub=0):
    """Made-up artists with and without a style, and edges that may repeat or join a vertex to itself."""
    rng = random.Random(seed)
    ids = [f"Artist:{i}" for i in range(n)]
    nodes = [(x, "Artist", x, rng.choice([None, None, "a", "b", "B"])) for x in ids]
    edges = [(rng.choice(ids), rng.choice(ids)) for _ in range(m)] + [(ids[0], ids[i]) for i in range(1, hub)]
    edges += edges[:5]
    df = spark.createDataFrame(nodes, "id string, label string, name string, style string")
    rows = spark.createDataFrame([(*e, "Knows") for e in edges], "src string, dst string, type string")
    g = Graph({"Artist": df}, {EdgeDefinition("Knows", "Artist", "Artist", ()): rows})
    return g, *world_of(edges), {x[0]: x[3] for x in nodes}


def world_of(edges):
    adj = defaultdict(set)
    for a, b in edges:
        if a != b:
            adj[a].add(b)
            adj[b].add(a)
    return (adj,)


def suggestions(adj, performers, top=10):
    out = set()
    for x in performers:
        scores = defaultdict(float)
        for n in adj[x]:
            for y in adj[n]:
                if y != x and y in performers and y not in adj[x]:
                    scores[y] += 1 / math.log(len(adj[n]))
        best = sorted((-round(s, 6), y) for y, s in scores.items())[:top]
        out |= {(x, k + 1, y, -s) for k, (s, y) in enumerate(best)}
    return out


def styles_by_hand(adj, own, vertices):
    found = {v: (own[v], 0) for v in vertices if own.get(v) is not None}
    for n in range(1, len(vertices) + 2):
        gained = {}
        for v in vertices:
            near = Counter(found[u][0] for u in adj[v] if u in found)
            if v not in found and near:
                gained[v] = (min(near, key=lambda s: (-near[s], s.encode())), n)
        if not gained:
            return {v: found.get(v, (None, None)) for v in vertices}
        found |= gained


def parts_by_hand(adj):
    """Takes each vertex out and counts what the rest of its neighbours' component falls into."""
    out = {}
    for v in list(adj):
        left, n = set(adj[v]), 0
        without = {a: b - {v} for a, b in adj.items() if a != v}
        while left:
            left -= set(distances(defaultdict(set, without), left.pop()))
            n += 1
        if n > 1:
            out[v] = n
    return out


@pytest.mark.parametrize("seed, n, m, hub", [(1, 40, 45, 0), (2, 60, 60, 30), (3, 30, 60, 0), (4, 50, 25, 0)])
def test_random_graphs(spark, seed, n, m, hub):
    g, adj, own = random_graph(spark, seed, n, m, hub)
    got = {r.id: r.parts for r in bridges.bridge_vertices(g, hub_edges=7).collect()}
    assert got == parts_by_hand(adj)
    got = {r.id: (r.style, r["round"]) for r in neighbours.spread_styles(g, hub_edges=7).collect()}
    assert got == styles_by_hand(adj, own, own)
    got = {tuple(r) for r in neighbours.recommend(g, top=3, tile_rows=5).collect()}
    assert got == suggestions(adj, set(own), 3)


def test_bridges_of_trees_and_a_ring(spark, scratch):
    """A ring with a chain and twenty leaves on it, a chain and a single pair; some edges repeat, lead back or have an open end."""
    ring = [(f"r{i}", f"r{(i + 1) % 6}") for i in range(6)]
    hanging = [("r0", "c1"), ("c1", "c2"), ("c3", "c2"), *(("r3", f"leaf{i}") for i in range(20))]
    apart = [("p", "q"), ("x1", "x2"), ("x2", "x3"), ("x3", "x4")]
    edges = ring + hanging + apart
    (adj,) = world_of(edges)
    nodes = spark.createDataFrame([(x, "N", x) for x in [*adj, "alone"]], "id string, label string, name string")
    rows = [(*x, "E") for x in [*edges, ("c2", "c1"), ("r3", "leaf0"), ("p", "p"), ("alone", "alone"), ("q", None), (None, None)]]
    g = Graph({"N": nodes}, {EdgeDefinition("E", "N", "N", ()): spark.createDataFrame(rows, "src string, dst string, type string")})
    rest, cut = bridges._cut_dead_ends(g, scratch)
    assert {frozenset(x) for x in rest.collect()} == {frozenset(x) for x in ring}
    assert sorted(sorted(x) for y in cut for x in y.collect()) == sorted(sorted(x) for x in hanging + apart)
    assert {r.id: r.parts for r in bridges.bridge_vertices(g).collect()} == parts_by_hand(adj)


def test_bridge_levels_are_stored_apart(spark, scratch):
    g, adj, _ = random_graph(spark, 2, 60, 60)
    _, parents, depth = bridges._forest(g, scratch, 7)
    assert {x for x in os.listdir(f"{scratch}/parents") if "=" in x} == {f"level={i}" for i in range(1, depth + 1)}
    assert all(r.parent in adj[r.id] for r in parents.collect())


def test_graph_without_edges(spark):
    g, _, own = random_graph(spark, 5, 4, 0)
    assert bridges.bridge_vertices(g).isEmpty()
    assert neighbours.recommend(g).isEmpty()
    assert {r.closeness for r in neighbours.closeness(g).collect()} == {0.0}
    assert {r.id: r.style for r in neighbours.spread_styles(g).collect()} == own


@pytest.mark.parametrize("n, m, words", [(2000, 5000, 4), (150, 200, 1)])
def test_closeness_from_a_sample(spark, scratch, n, m, words):
    g, adj, own = random_graph(spark, 8, n, m)
    got = {r.id: r.closeness for r in closeness(g, ("Artist",), words, scratch).collect()}
    assert set(got) == set(own)
    for v in list(own)[:150]:
        want = sum(1 / d for d in distances(adj, v).values() if d)
        assert abs(got[v] - want) <= 0.1 * want
    # A vertex takes a few short rows, not one of kilobytes for every round.
    stored = sum(os.path.getsize(os.path.join(at, x)) for at, _, files in os.walk(scratch) for x in files if x.endswith(".parquet"))
    assert stored < 1000 * n + 1_000_000


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_jobs_on_the_catalogue(spark, folder):
    g = graph(spark, folder)
    (adj,) = world_of([(r.src, r.dst) for r in g.edges().select("src", "dst").collect()])
    vertices = {r.id: r.label for r in g.vertex_index().collect()}
    performers = {v for v, label in vertices.items() if label != "Release"}
    assert {tuple(r) for r in network.recommend_performers(spark, folder).collect()} == suggestions(adj, performers)
    own = {r.id: r.style for label in ("Artist", "Band") for r in g.node_table(label).select("id", "style").collect()}
    assert {r.id: (r.style, r["round"]) for r in network.fill_missing_styles(spark, folder).collect()} == styles_by_hand(adj, own, vertices)
    got = {r.id: r.closeness for r in network.performer_closeness(spark, folder).collect()}
    assert set(got) == performers
    for v in performers:
        want = sum(1 / d for d in distances(adj, v).values() if d)
        assert abs(got[v] - want) <= 0.1 * want
    (members,) = world_of([(r.src, r.dst) for r in g.edges("PartOf").select("src", "dst").collect()])
    assert {r.id: r.parts for r in network.bridge_performers(spark, folder).collect()} == parts_by_hand(members)


def stored_rows(spark, folder):
    """Rows of all levels that a search has stored."""
    return sum(spark.read.parquet(f"{folder}/{x}").count() for x in os.listdir(folder) if x.startswith("level_"))


def test_paths_from_many_to_one(spark, scratch):
    g, adj, _ = random_graph(spark, 5, 60, 110)
    vertices = g.vertex_index().select("id")
    got = paths.shortest_paths(g, vertices, vertices.filter("id = 'Artist:7'"), 6, folder=scratch, hub_edges=3).collect()
    far = distances(adj, "Artist:7")

    def smallest(x):
        return [x] if x == "Artist:7" else [x, *smallest(min(y for y in adj[x] if far[y] == far[x] - 1))]

    assert {r.source: (r.hops, r.nodes, r.edge_types) for r in got} == {
        x: (d, smallest(x), ["Knows"] * d) for x, d in far.items() if 0 < d <= 6}
    # One search serves all sources.
    assert stored_rows(spark, scratch) <= 2 * 60


def test_many_groups_share_rows(spark, scratch):
    g, adj, _ = random_graph(spark, 6, 80, 120)
    members = [(f"Artist:{i}", f"g{i}") for i in range(70)]
    got = paths.group_distances(g, spark.createDataFrame(members, "id string, `group` string"), folder=scratch, hub_edges=3).collect()
    want = {(a, b, 1, float(d), d) for x, a in members for y, b in members if a != b and (d := distances(adj, x).get(y))}
    assert {tuple(r) for r in got} == want
    assert stored_rows(spark, scratch) < 70 * 80 / 3


def test_blocks_of_groups_share_rows(spark, scratch):
    g, adj, _ = random_graph(spark, 9, 150, 220)
    members = [(f"Artist:{i}", f"g{i}") for i in range(140)] + [("Artist:0", None), ("Artist:0", "g1"), ("Artist:1", "g1"), ("unknown", "g2")]
    rows = spark.createDataFrame(members, "id string, `group` string")
    got = {n: {tuple(r) for r in paths.group_distances(g, rows, f"{scratch}/{n}", 3, columns=n).collect()} for n in (1, 2, 8)}
    near = {x: distances(adj, x) | {x: 0} for x in adj}
    groups = {x: [v for v, y in dict.fromkeys(members) if y == x] for x in {y for _, y in members if y}}
    want = set()
    for a, b in ((a, b) for a in groups for b in groups if a != b):
        # A member of both groups is at no distance from the other, and is not counted.
        hops = [d for v in groups[a] if v in near and (d := min((near[v].get(u, math.inf) for u in groups[b]))) not in (0, math.inf)]
        want |= {(a, b, len(hops), sum(hops) / len(hops), min(hops))} if hops else set()
    assert got[1] == got[2] == got[8] == want
    stored = {n: stored_rows(spark, f"{scratch}/{n}") for n in got}
    assert stored[8] < stored[2] < stored[1]


def test_search_leaves_out_dead_ends(spark, scratch):
    """a - b - c is a path between ends, x hangs on b, and y on the end c."""
    nodes = spark.createDataFrame([(x, "N", x) for x in "abcxy"], "id string, label string, name string")
    edges = spark.createDataFrame([("a", "b", "E"), ("b", "c", "E"), ("b", "x", "E"), ("y", "c", "E")], "src string, dst string, type string")
    g = Graph({"N": nodes}, {EdgeDefinition("E", "N", "N", ()): edges})
    table, parts = paths.adjacency(g, scratch, ends=spark.createDataFrame([("a",), ("c",)], "id string"))
    assert {(r.a, r.b) for r in spark.table(table).collect()} == {("a", "b"), ("b", "a"), ("b", "c"), ("c", "b")}
    assert {r.a for r in parts.collect()} == {"a", "b", "c"}
    spark.sql(f"DROP TABLE {table}")


def test_search_works_edges_out_once(spark, scratch):
    g, _, _ = random_graph(spark, 3, 30, 60)
    (definition, edges), = g.edges_by_definition.items()
    passed = spark.sparkContext.accumulator(0)

    def count(x):
        passed.add(1)
        return x

    g = Graph(g.nodes, {definition: edges.withColumn("src", F.udf(count, "string").asNondeterministic()("src"))})
    table, _ = paths.adjacency(g, scratch)
    spark.sql(f"DROP TABLE {table}")
    assert passed.value == edges.count()
