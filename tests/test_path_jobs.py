"""Path and component jobs on the catalogue tables against a plain Python search.

These jobs have no SQL form, so the graph is collected (the test tables are
small) and searched breadth-first in Python: every returned path must be a
real path of the stated length, its length must be the shortest distance,
and the set of (source, target) pairs must be complete.
"""

from __future__ import annotations

import os
from collections import defaultdict, deque

import pytest

from graphweave.jobs import paths as pj
from graphweave.jobs.common import UNKNOWN_PERFORMER_NAME
from graphweave.jobs.common import graph as _graph
from graphweave.plans import match


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def world(spark, folder):
    g = _graph(spark, folder)
    types = defaultdict(set)
    adj = defaultdict(set)
    for r in g.edges().select("src", "dst", "type").collect():
        if r.src != r.dst:
            adj[r.src].add(r.dst)
            adj[r.dst].add(r.src)
            types[frozenset((r.src, r.dst))].add(r.type)
    vertices = {r.id for r in g.vertex_index().select("id").collect()}
    return g, adj, types, vertices


def distances(adj, source, bound=None):
    dist = {source: 0}
    todo = deque([source])
    while todo:
        u = todo.popleft()
        if bound is not None and dist[u] == bound:
            continue
        for w in adj[u]:
            if w not in dist:
                dist[w] = dist[u] + 1
                todo.append(w)
    return dist


def ids(df):
    return {r.id for r in df.select("id").collect()}


def check_paths(rows, adj, types, bound):
    for r in rows:
        assert r.nodes[0] == r.source and r.nodes[-1] == r.target
        assert len(r.nodes) == r.hops + 1 == len(r.edge_types) + 1
        for a, b, t in zip(r.nodes, r.nodes[1:], r.edge_types):
            assert b in adj[a]
            assert t == min(types[frozenset((a, b))])
        assert r.hops == distances(adj, r.source, bound)[r.target]


def all_pairs(adj, sources, targets, bound):
    out = {}
    for s in sources:
        d = distances(adj, s, bound)
        for t in targets:
            if t != s and t in d:
                out[(s, t)] = d[t]
    return out


def test_paths_from_unknown_artists_to_metal_bands(spark, folder, world):
    g, adj, types, _ = world
    rows = pj.shortest_paths_artist_to_metal_bands(spark, folder).collect()
    check_paths(rows, adj, types, 6)
    sources = ids(match.find_nodes(g, "Artist", name=UNKNOWN_PERFORMER_NAME))
    targets = ids(match.search_nodes(g, "Band", "style", "metal"))
    assert {(r.source, r.target) for r in rows} == set(all_pairs(adj, sources, targets, 6))


def test_closest_metal_electro_pairs(spark, folder, world):
    g, adj, types, _ = world
    rows = pj.shortest_paths_metal_to_electro_bands(spark, folder).collect()
    check_paths(rows, adj, types, 8)
    sources = ids(match.search_nodes(g, "Band", "style", "metal"))
    targets = ids(match.search_nodes(g, "Band", "style", "electro"))
    pairs = all_pairs(adj, sources, targets, 8)
    want = sorted((h, s, t) for (s, t), h in pairs.items())[:5]
    assert sorted((r.hops, r.source, r.target) for r in rows) == want


def test_paths_between_named_nodes(spark, folder, world):
    g, adj, types, _ = world
    rows = pj.shortest_path_between_named(spark, folder).collect()
    check_paths(rows, adj, types, 10)
    names = {r.name for r in match.most_linked_band_name(g).collect()}
    sources = {r.id for r in g.node_table("Band").select("id", "name").collect() if r.name in names}
    targets = ids(match.find_nodes(g, "Artist", name=UNKNOWN_PERFORMER_NAME))
    assert {(r.source, r.target) for r in rows} == set(all_pairs(adj, sources, targets, 10))


def test_reach_summary_and_components(spark, folder, world):
    g, adj, _, vertices = world
    anchor = {r.id for r in match.most_linked_band_name(g).collect()}
    summary = pj.reach_summary(spark, folder).collect()
    assert {r.source for r in summary} == anchor
    for r in summary:
        d = distances(adj, r.source)
        far = [h for v, h in d.items() if v != r.source]
        assert r.reached_all == len(far)
        assert r.reached_within == sum(1 for h in far if h <= 6)
        assert r.greatest_distance == max(far, default=0)

    # Union-find: every vertex's component is the smallest id joined to it.
    parent = {v: v for v in vertices}

    def root(v):
        while parent[v] != v:
            parent[v] = parent[parent[v]]
            v = parent[v]
        return v

    for a, nbrs in adj.items():
        for b in nbrs:
            ra, rb = root(a), root(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for v in vertices:
        members[root(v)].append(v)
    want = {v: min(vs) for vs in members.values() for v in vs}
    got = {r.id: r.component for r in pj.connected_components(spark, folder).collect()}
    assert got == want
    sizes = {r.component: r.size for r in pj.component_sizes(spark, folder).collect()}
    assert sizes == {min(vs): len(vs) for vs in members.values()}
