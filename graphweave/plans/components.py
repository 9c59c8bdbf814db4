"""Connected components of the undirected graph.

Uses the alternating large-star / small-star rounds of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014). The edge set is
kept as distinct pairs (hi, lo) with hi > lo. Each round is two aggregations
and two joins and the number of rounds grows with the logarithm of the
component size, not its diameter, so long chains do not mean long jobs.

* large-star: every edge (v, u), v > u, becomes (v, m(u)), where m(u) is the
  smallest of u and its smaller neighbours;
* small-star: every node u with smaller neighbours, m(u) being the smallest,
  links itself and those neighbours to m(u).

When a round changes nothing every edge is (node, smallest id of its
component). Each round's pairs are written to the shared work folder and
read back, which cuts the lineage and lets the planner see real sizes. The
per-node minimum is a partial aggregate, so hubs are pre-reduced map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from graphweave.plans.graph import Graph
from graphweave.session import work_dir


def _store(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _large_star(p: DataFrame, moved: Observation) -> DataFrame:
    mins = p.groupBy(F.col("hi").alias("u")).agg(F.min("lo").alias("m"))
    joined = p.join(mins, p["lo"] == mins["u"], "left").observe(
        moved, F.count(F.when(F.col("m").isNotNull(), 1)).alias("n")
    )
    return joined.select("hi", F.coalesce("m", "lo").alias("lo")).distinct()


def _small_star(p: DataFrame, spread: Observation) -> DataFrame:
    mins = p.groupBy(F.col("hi").alias("u")).agg(F.min("lo").alias("m"))
    spokes = (
        p.join(mins, p["hi"] == mins["u"])
        .filter(F.col("lo") != F.col("m"))
        .observe(spread, F.count(F.lit(1)).alias("n"))
        .select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
    )
    centres = mins.select(F.col("u").alias("hi"), F.col("m").alias("lo"))
    return spokes.unionAll(centres).distinct()


def component_links(edges: DataFrame, folder: str, max_rounds: int = 1000) -> DataFrame:
    """(hi, lo): each non-minimal vertex with the smallest id of its component.

    ``edges`` needs ``src`` and ``dst``; direction and type are ignored. A
    round changes nothing exactly when large-star moves no edge (no edge's
    lower end has a smaller neighbour) and small-star adds no spoke (every
    node has one smaller neighbour); both are counted while the round's
    result is written, so no extra job checks convergence.
    """
    p = edges.select(
        F.greatest("src", "dst").alias("hi"), F.least("src", "dst").alias("lo")
    ).filter(F.col("hi") != F.col("lo")).distinct()
    p = _store(p, f"{folder}/round_0")
    if p.isEmpty():
        # No edges: every vertex is its own component. Returning here also
        # keeps the rounds off empty inputs, whose observed counts adaptive
        # execution may prune away.
        return p
    for r in range(1, max_rounds + 1):
        moved, spread = Observation(), Observation()
        q = _store(_small_star(_large_star(p, moved), spread), f"{folder}/round_{r}")
        if int(moved.get["n"]) == 0 and int(spread.get["n"]) == 0:
            return q
        p = q
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")


def connected_components(g: Graph, folder: str | None = None) -> DataFrame:
    """id, component (smallest id joined to it by a chain of edges) for every vertex."""
    v = g.vertex_index().select("id")
    links = component_links(g.edges(), folder or work_dir(v.sparkSession, "components"))
    return v.join(links.select(F.col("hi").alias("id"), "lo"), "id", "left").select(
        "id", F.coalesce("lo", "id").alias("component")
    )


def component_sizes(g: Graph, folder: str | None = None) -> DataFrame:
    """Per component: size and its Artist, Band and Release vertices."""
    cc = connected_components(g, folder)
    labelled = cc.join(g.vertex_index().select("id", "label"), "id")
    return labelled.groupBy("component").agg(
        F.count(F.lit(1)).alias("size"),
        F.count(F.when(F.col("label") == "Artist", 1)).alias("artists"),
        F.count(F.when(F.col("label") == "Band", 1)).alias("bands"),
        F.count(F.when(F.col("label") == "Release", 1)).alias("releases"),
    )
