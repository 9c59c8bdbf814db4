"""How close vertices are to everybody else: the sum of 1 / distance to all that they reach.

Searches start from a sample of vertices, drawn in each component, and all of them run at once: a row
says with one bit for each search which of them reach a vertex first at that level (Then et al., "The
More the Merrier", VLDB 2014). Components share the bits, as their searches never meet. Neighbours
are counted exactly. What lies farther off is the number of those vertices times the mean of
1 / distance to the sampled ones among them (Eppstein and Wang, "Fast Approximation of Centrality",
2004). So a component with no more vertices than searches gets exact sums.

The spread of the distances shows how far off a sum may be. While that is too much, further vertices
are drawn, in the end all of them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from graphweave.plans.components import component_links
from graphweave.plans.graph import Graph
from graphweave.plans.numbered import both_ways, bucketed, numbered
from graphweave.plans.paths import _store, _store_counted
from graphweave.session import work_dir

#: Searches of one pass in a component: this many numbers of 64 bits.
WORDS = 4
#: Standard error, as a share of the sum, that the vertices of sampled components may have on average, and each of them.
MEAN_ERROR, MOST_ERROR = 0.02, 0.05


def _drawn(members: DataFrame, turn: int, words: int) -> DataFrame:
    """(node, w0, w1, ...): the vertices from which pass ``turn`` searches, each with its bit."""
    size = 64 * words
    order = F.xxhash64("node")
    # Far more than needed, so that a component is never ranked as a whole.
    some = members.filter((order / F.lit(2.0**64) + 0.5) * F.col("size") < 2 * size * (turn + 1))
    rank = F.row_number().over(Window.partitionBy("component").orderBy(order, "node")) - 1 - size * turn
    bit = lambda i: F.when(F.expr(f"slot div 64 = {i}"), F.expr("shiftleft(1L, cast(slot % 64 as int))")).otherwise(F.lit(0).cast("long"))
    return some.withColumn("slot", rank).filter(F.col("slot").between(0, size - 1)).select("node", *(bit(i).alias(f"w{i}") for i in range(words)))


def _search(links: DataFrame, start: DataFrame, words: int, folder: str) -> list[DataFrame]:
    """Stored levels 1, 2, ... (node, w0, w1, ...) of the searches from ``start``: the bits that are new to a vertex."""
    bits, none = [f"w{i}" for i in range(words)], F.lit(0).cast("long")
    cur, prev, levels = _store(start, f"{folder}/level_0"), None, []
    while True:
        # A neighbour of a level lies on it, on the one before or on the next.
        seen = cur if prev is None else cur.unionAll(prev)
        heard = links.join(cur, links["a"] == cur["node"]).select(F.col("b").alias("node"), *bits, *(none.alias(f"old_{w}") for w in bits))
        both = heard.unionAll(seen.select("node", *(none.alias(w) for w in bits), *bits)).groupBy("node").agg(
            *(F.bit_or(w).alias(w) for w in bits), *(F.bit_or(f"old_{w}").alias(f"old_{w}") for w in bits))
        new = both.select("node", *(F.col(w).bitwiseAND(F.bitwise_not(f"old_{w}")).alias(w) for w in bits))
        new, size = _store_counted(new.filter(" or ".join(f"{w} <> 0" for w in bits)), f"{folder}/level_{len(levels) + 1}")
        if not size:
            return levels
        levels.append(new)
        prev, cur = cur, new


def _sums(members: DataFrame, levels: list[tuple[int, DataFrame]], words: int) -> DataFrame:
    """(node, closeness, error) of ``members`` from the numbered levels of all passes; ``error`` is a share of the sum."""
    found = reduce(lambda x, y: x + y, (F.bit_count(f"w{i}") for i in range(words)))
    met = reduce(DataFrame.unionAll, [x.select("node", found.alias("n"), F.lit(d).alias("distance")) for d, x in levels]).filter("distance > 1").groupBy("node").agg(
        F.sum("n").alias("n"), F.sum(F.col("n") / F.col("distance")).alias("s"),
        F.sum(F.col("n") / (F.col("distance") * F.col("distance"))).alias("s2"))
    far = F.col("size") - 1 - F.col("neighbours")
    mean = F.col("s") / F.col("n")
    spread = F.greatest(F.lit(0.0), (F.col("s2") / F.col("n") - mean * mean) / F.col("n") * (1 - F.col("n") / far))
    # Beyond the neighbours 1 / distance is at most a half; without a sampled vertex there, no more is known.
    rest, off = F.coalesce(far * mean, far / 4), F.coalesce(far * F.sqrt(spread), far / 4)
    total = F.col("neighbours") + rest
    return members.join(met, "node", "left").select("node", total.alias("closeness"), (off / total).alias("error"))


def closeness(g: Graph, labels: tuple[str, ...], words: int = WORDS, folder: str | None = None) -> DataFrame:
    """id, name, closeness of the vertices of ``labels``, within a few percent; 0 for one without edges."""
    folder = folder or work_dir(g.edges().sparkSession, "closeness")
    names, pairs = numbered(g, folder)
    wanted = g.vertex_index().filter(F.col("label").isin(*labels))
    if pairs.isEmpty():
        return wanted.select("id", "name", F.lit(0.0).alias("closeness"))
    component = component_links(pairs, f"{folder}/components").select(F.col("hi").alias("node"), F.col("lo").alias("component"))
    sizes = component.groupBy("component").agg((F.count(F.lit(1)) + 1).alias("size"))
    with bucketed(both_ways(pairs), ["a"], f"{folder}/links") as links:
        neighbours = links.groupBy(F.col("a").alias("node")).agg(F.count(F.lit(1)).alias("neighbours"))
        members = _store(neighbours.join(component, "node", "left").withColumn("component", F.coalesce("component", "node"))
                         .join(sizes, "component"), f"{folder}/members")
        levels, turn = [], 0
        while True:
            found = _search(links, _drawn(members, turn, words), words, f"{folder}/pass_{turn}")
            levels += enumerate(found, 1)
            sums = _store(_sums(members, levels, words), f"{folder}/sums_{turn}")
            off = sums.filter("error > 0").agg(F.avg("error"), F.max("error")).first()
            if off[0] is None or (off[0] <= MEAN_ERROR and off[1] <= MOST_ERROR):
                break
            turn += 1
    by_id = names.join(sums, "node").select("id", "closeness")
    return wanted.join(by_id, "id", "left").select("id", "name", F.coalesce("closeness", F.lit(0.0)).alias("closeness"))
