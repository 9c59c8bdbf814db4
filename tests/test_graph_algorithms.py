"""Breadth-first paths and components against a plain Python search on random graphs."""

from __future__ import annotations

from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from graphweave.plans import components, paths
from graphweave.plans.graph import EdgeDefinition, Graph

edge_lists = st.lists(
    st.tuples(st.integers(0, 11), st.integers(0, 11), st.sampled_from(["A", "B"])), max_size=18
)


def tiny_graph(spark, n: int, edges) -> Graph:
    # Ids are not zero-padded, so binary order ('N:10' < 'N:2') is exercised.
    v = spark.createDataFrame([(f"N:{i}", "N", i, f"n{i}") for i in range(n)],
                              "id string, label string, iddb bigint, name string")
    e = spark.createDataFrame([(f"N:{a}", f"N:{b}", t) for a, b, t in edges if a < n and b < n],
                              "src string, dst string, type string")
    return Graph(nodes={"N": v}, edges_by_definition={EdgeDefinition("E", "N", "N", ()): e})


def python_paths(n, edges, source, max_hops):
    adj = defaultdict(dict)
    for a, b, t in edges:
        if a >= n or b >= n or a == b:
            continue
        for x, y in ((f"N:{a}", f"N:{b}"), (f"N:{b}", f"N:{a}")):
            adj[x][y] = min(adj[x].get(y, t), t)
    best = {source: [source]}
    frontier = [source]
    for _ in range(max_hops):
        cand = {}
        for u in frontier:
            for w in adj[u]:
                if w not in best and (w not in cand or best[u] + [w] < cand[w]):
                    cand[w] = best[u] + [w]
        if not cand:
            break
        best.update(cand)
        frontier = list(cand)
    return best, adj


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(n=st.integers(2, 12), edges=edge_lists, max_hops=st.integers(1, 6),
       hub_edges=st.sampled_from([1, 2, paths.HUB_EDGES]))
def test_shortest_paths_match_python(spark, n, edges, max_hops, hub_edges):
    g = tiny_graph(spark, n, edges)
    sources = spark.createDataFrame([("N:0",), ("N:1",)], "id string")
    targets = g.vertices().select("id")
    got = {(r.source, r.target): (r.hops, r.nodes, r.edge_types)
           for r in paths.shortest_paths(g, sources, targets, max_hops, hub_edges=hub_edges).collect()}
    want = {}
    for s in ("N:0", "N:1"):
        best, adj = python_paths(n, edges, s, max_hops)
        for t, p in best.items():
            if t != s:
                want[(s, t)] = (len(p) - 1, p, [adj[p[i]][p[i + 1]] for i in range(len(p) - 1)])
    assert got == want


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(n=st.integers(2, 12), edges=edge_lists, hub_edges=st.sampled_from([1, 3, paths.HUB_EDGES]))
def test_hop_distances_and_components_match_python(spark, n, edges, hub_edges):
    g = tiny_graph(spark, n, edges)
    src = spark.createDataFrame([("N:0",)], "id string")
    got = {r.id: r.hops for r in paths.hop_distances(g, src, hub_edges=hub_edges).collect()}
    best, _ = python_paths(n, edges, "N:0", n)
    assert got == {t: len(p) - 1 for t, p in best.items() if t != "N:0"}

    parent = {f"N:{i}": f"N:{i}" for i in range(n)}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b, _ in edges:
        if a < n and b < n:
            x, y = find(f"N:{a}"), find(f"N:{b}")
            if x != y:
                parent[max(x, y)] = min(x, y)
    groups = defaultdict(list)
    for v in parent:
        groups[find(v)].append(v)
    want = {v: min(m) for m in groups.values() for v in m}
    assert {r.id: r.component for r in components.connected_components(g).collect()} == want


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(n=st.integers(1, 12), edges=edge_lists, hops=st.integers(0, 3))
def test_ego_network_matches_python(spark, n, edges, hops):
    g = tiny_graph(spark, n, edges)
    # Two centres; N:5 is not a vertex when n <= 5 and then contributes nothing.
    centres = spark.createDataFrame([("N:0",), ("N:5",), ("N:0",)], "id string")
    got = sorted(tuple(r) for r in paths.ego_network(g, centres, hops).collect())
    dist = {}
    for c in ("N:0", "N:5"):
        if int(c[2:]) < n:
            best, _ = python_paths(n, edges, c, hops)
            for v, p in best.items():
                dist[v] = min(dist.get(v, len(p) - 1), len(p) - 1)
    want = sorted(
        (f"N:{a}", dist[f"N:{a}"], f"N:{b}", dist[f"N:{b}"], t)
        for a, b, t in edges if a < n and b < n and f"N:{a}" in dist and f"N:{b}" in dist
    )
    assert got == want


def test_hub_split_adjacency_keeps_every_neighbour(spark):
    # A star: N:0 joined to N:1..N:9, plus a repeated and a reversed edge.
    edges = [(0, i, "A") for i in range(1, 10)] + [(0, 3, "B"), (5, 0, "A")]
    g = tiny_graph(spark, 10, edges)
    src = spark.createDataFrame([("N:0",)], "id string")
    for hub_edges in (1, 2, 4, 9):
        got = {r.id: r.hops for r in paths.hop_distances(g, src, 1, hub_edges=hub_edges).collect()}
        assert got == {f"N:{i}": 1 for i in range(1, 10)}
    folder = paths.work_dir(spark, "hub-test")
    table, parts = paths.adjacency(g, folder, hub_edges=4)
    adj = spark.table(table)
    assert {(r.a, r.parts) for r in parts.collect()} == {("N:0", 3)} | {(f"N:{i}", 1) for i in range(1, 10)}
    assert adj.filter("a = 'N:0'").select("part").distinct().count() <= 3
    assert adj.filter("a = 'N:0'").count() == 9


def test_levels_join_the_adjacency_where_it_lies(spark):
    g = tiny_graph(spark, 10, [(0, i, "A") for i in range(1, 10)])
    src = spark.createDataFrame([("N:0",)], "id string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for hub_edges in (4, 100):
            with paths._Search(g, spark, hub_edges=hub_edges) as search:
                level = search.expand(search.start(src, with_paths=False))
                assert "Bucketed: true" in level._jdf.queryExecution().executedPlan().toString()
                table = search.table
            assert not spark.catalog.tableExists(table)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_limit_keeps_closest_pairs(spark):
    # A path 0-1-2-3-4: from 0 and 4, the two closest targets are one hop away.
    g = tiny_graph(spark, 5, [(0, 1, "A"), (1, 2, "A"), (2, 3, "A"), (3, 4, "A")])
    s = spark.createDataFrame([("N:0",), ("N:4",)], "id string")
    rows = paths.shortest_paths(g, s, g.vertices().select("id"), 4, limit=2).collect()
    assert [(r.source, r.target, r.hops) for r in rows] == [("N:0", "N:1", 1), ("N:4", "N:3", 1)]


def test_unknown_source_gives_no_rows(spark):
    g = tiny_graph(spark, 3, [(0, 1, "A")])
    s = spark.createDataFrame([("N:9",)], "id string")
    assert paths.hop_distances(g, s, 3).count() == 0
    assert paths.shortest_paths(g, s, g.vertices().select("id"), 3).count() == 0


def test_graph_plans_have_no_cartesian_product_or_python(spark, small_catalog):
    from graphweave.plans import analytics, match, music

    g = music.music_graph(small_catalog)
    plans = [
        match.expand(g, g.node_table("Band").select("id")),
        match.match_edges(g, "Artist", "Band"),
        analytics.node_degrees(g),
        analytics.shared_member_bands(g),
        analytics.co_credited_artist_pairs(g),
    ]
    for df in plans:
        text = df._jdf.queryExecution().executedPlan().toString()
        assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
