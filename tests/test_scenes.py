"""Scenes and distances between groups, against plain Python answers."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import pytest

from graphweave.jobs import network
from graphweave.jobs.common import graph
from graphweave.plans import paths
from graphweave.plans.scenes import scenes
from test_network import random_graph, world_of
from test_path_jobs import distances


def modularity(adj, group):
    ends = sum(map(len, adj.values()))
    inside, degree = defaultdict(int), defaultdict(int)
    for v, near in adj.items():
        degree[group[v]] += len(near)
        inside[group[v]] += sum(group[u] == group[v] for u in near)
    return sum(inside[c] / ends - (degree[c] / ends) ** 2 for c in degree)


def louvain(adj, rng):
    """One vertex at a time, in random order, until no move raises modularity; then the same on the groups."""
    weights = {v: dict.fromkeys(near, 1) for v, near in adj.items()}
    degree = {v: len(near) for v, near in adj.items()}
    ends, member = sum(degree.values()), {v: v for v in adj}
    while True:
        group, total, order = {v: v for v in weights}, dict(degree), list(weights)
        rng.shuffle(order)
        changed, moved = False, True
        while moved:
            moved = False
            for v in order:
                near = defaultdict(int, {group[v]: 0})
                for u, w in weights[v].items():
                    if u != v:
                        near[group[u]] += w
                total[group[v]] -= degree[v]
                gain = {c: w - degree[v] * total[c] / ends for c, w in near.items()}
                best = max(gain, key=gain.get)
                if gain[best] > gain[group[v]] + 1e-9:
                    group[v], moved, changed = best, True, True
                total[group[v]] += degree[v]
        if not changed:
            return member
        member = {v: group[c] for v, c in member.items()}
        merged = defaultdict(lambda: defaultdict(int))
        for v, near in weights.items():
            for u, w in near.items():
                merged[group[v]][group[u]] += w
        weights, degree = merged, {c: total[c] for c in merged}


def check_scenes(adj, vertices, got):
    assert set(got) == set(vertices)
    members = defaultdict(set)
    for v, scene in got.items():
        members[scene].add(v)
    for scene, group in members.items():
        assert scene == min(group, key=str.encode)
        inside = defaultdict(set, {v: adj[v] & group for v in group})
        assert set(distances(inside, scene)) | {scene} == group
    linked = {v: near for v, near in adj.items() if near}
    if linked:
        best = max(modularity(linked, louvain(linked, random.Random(i))) for i in range(10))
        assert modularity(linked, got) >= 0.9 * best


@pytest.mark.parametrize("seed, n, m, hub", [(1, 80, 100, 0), (2, 60, 60, 30), (3, 5, 0, 0)])
def test_random_graphs(spark, seed, n, m, hub):
    g, adj, own = random_graph(spark, seed, n, m, hub)
    check_scenes(adj, own, {r.id: r.scene for r in scenes(g, hub_edges=7).collect()})


def test_rounds_carry_numbers(spark, scratch):
    g, adj, own = random_graph(spark, 1, 80, 100)
    check_scenes(adj, own, {r.id: r.scene for r in scenes(g, scratch).collect()})
    for part in ("level_0/links", "turn_1"):
        assert "string" not in dict(spark.read.parquet(f"{scratch}/{part}").dtypes).values()


def distances_by_hand(adj, group):
    out = {}
    for v, own in group.items():
        nearest = {}
        for u, d in distances(adj, v).items():
            if group.get(u) is not None and group[u] != own:
                nearest[group[u]] = min(d, nearest.get(group[u], d))
        for other, d in nearest.items():
            out.setdefault((own, other), []).append(d)
    return {k: (len(d), round(sum(d) / len(d), 6), min(d)) for k, d in out.items()}


def test_group_distances(spark):
    g, adj, own = random_graph(spark, 4, 50, 50, 20)
    styled = {v: s for v, s in own.items() if s is not None}
    members = spark.createDataFrame(list(styled.items()), "id string, group string")
    got = {(r.from_group, r.to_group): (r.members, round(r.mean_hops, 6), r.min_hops) for r in paths.group_distances(g, members, hub_edges=7).collect()}
    assert got == distances_by_hand(adj, styled)
    lonely, _, own = random_graph(spark, 5, 4, 0)
    assert paths.group_distances(lonely, members).isEmpty()


@pytest.mark.parametrize("part", ["sf0.001", "odd"])
def test_jobs_on_the_catalogue(spark, data_dir, part):
    folder = os.path.join(data_dir, part)
    g = graph(spark, folder)
    (adj,) = world_of([(r.src, r.dst) for r in g.edges().select("src", "dst").collect()])
    vertices = [r.id for r in g.vertex_index().collect()]
    check_scenes(adj, vertices, {r.id: r.scene for r in network.music_scenes(spark, folder).collect()})
    styles = {r.id: r.style for r in g.node_table("Band").select("id", "style").collect() if r.style is not None}
    got = {(r.from_style, r.to_style): (r.bands, round(r.mean_hops, 6), r.min_hops) for r in network.style_distances(spark, folder).collect()}
    assert got == distances_by_hand(adj, styles)
