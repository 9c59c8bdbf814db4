"""Aggregate questions about a graph: degrees, hubs, pairs and counts.

Degree counting reads the edges once, turns each into two (vertex, in, out)
rows and sums them in one partially aggregated shuffle, so a hub vertex with millions of
edges is pre-summed on the map side instead of reaching one task whole.

Pair counts (bands sharing members, artists sharing releases) join the edge
table with itself on the shared end and keep ordered pairs ``a < b``. A hub
end (a performer in very many bands, a release with very many performers) is
cut into bounded tiles by ``operators.pairs`` so no task expands a whole
group. Every pair that shares something is part of the answer, so nothing is
capped or sampled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from graphweave.operators.pairs import co_member_pairs
from graphweave.plans.graph import Graph


def node_degrees(g: Graph) -> DataFrame:
    """id, label, in_degree, out_degree, degree for every vertex (0 when edgeless)."""
    ends = g.edges().select(F.inline(F.array(
        F.struct(F.col("src").alias("id"), F.lit(0).alias("i"), F.lit(1).alias("o")),
        F.struct(F.col("dst").alias("id"), F.lit(1).alias("i"), F.lit(0).alias("o")),
    )))
    counts = ends.groupBy("id").agg(
        F.sum("i").cast("bigint").alias("in_degree"), F.sum("o").cast("bigint").alias("out_degree")
    )
    v = g.vertex_index()
    return v.join(counts, "id", "left").select(
        "id", "label", "name",
        F.coalesce("in_degree", F.lit(0)).cast("bigint").alias("in_degree"),
        F.coalesce("out_degree", F.lit(0)).cast("bigint").alias("out_degree"),
    ).withColumn("degree", F.col("in_degree") + F.col("out_degree"))


def isolated_nodes(g: Graph) -> DataFrame:
    """Vertices that no edge touches: id, label, name."""
    touched = g.edges().select(F.explode(F.array("src", "dst")).alias("id"))
    return g.vertex_index().join(touched, "id", "left_anti").select("id", "label", "name")


def top_hub_nodes(g: Graph, k: int = 20) -> DataFrame:
    """The ``k`` vertices with most edges (degree desc, id asc), ranked 1..k."""
    top = node_degrees(g).orderBy(F.col("degree").desc(), F.col("id").asc()).limit(k)
    # The window runs over at most k rows, after the top-k has been taken.
    rank = F.row_number().over(Window.orderBy(F.col("degree").desc(), F.col("id").asc()))
    return top.select(rank.alias("rank"), "id", "label", "name", "degree")


def parallel_edge_pairs(g: Graph) -> DataFrame:
    """(src, dst, type) joined by two or more edges, with their number."""
    return (
        g.edges().groupBy("src", "dst", "type")
        .agg(F.count(F.lit(1)).alias("edges"))
        .filter(F.col("edges") >= 2)
    )


def shared_member_bands(g: Graph) -> DataFrame:
    """Pairs of Band nodes with a common member Artist: band_a < band_b, shared."""
    e = g.edges_between("Artist", "Band", "PartOf")
    return co_member_pairs(e, "src", "dst", "band_a", "band_b", "shared")


def co_credited_artist_pairs(g: Graph) -> DataFrame:
    """Pairs of Artist nodes credited on the same Release: artist_a < artist_b, releases."""
    e = g.edges_between("Artist", "Release", "CollaborateTo")
    return co_member_pairs(e, "dst", "src", "artist_a", "artist_b", "releases")


def artist_release_counts(g: Graph) -> DataFrame:
    """Per Artist node: distinct collaboration releases and the sum of their refcounts."""
    e = g.edges_between("Artist", "Release", "CollaborateTo")
    per = e.groupBy(F.col("src").alias("id")).agg(
        F.count_distinct("dst").alias("releases"), F.sum("refcount").cast("bigint").alias("refcount_sum")
    )
    return g.node_table("Artist").select("id", "name").join(per, "id", "left").select(
        "id", "name", F.coalesce("releases", F.lit(0)).cast("bigint").alias("releases"),
        F.coalesce("refcount_sum", F.lit(0)).cast("bigint").alias("refcount_sum"),
    )


def band_member_counts(g: Graph) -> DataFrame:
    """Per Band node: distinct member Artists and member edges, with style and year."""
    e = g.edges_between("Artist", "Band", "PartOf")
    per = e.groupBy(F.col("dst").alias("id")).agg(
        F.count_distinct("src").alias("members"), F.count(F.lit(1)).alias("edges")
    )
    return g.node_table("Band").select("id", "name", "style", "year").join(per, "id", "left").select(
        "id", "name", "style", "year",
        F.coalesce("members", F.lit(0)).cast("bigint").alias("members"),
        F.coalesce("edges", F.lit(0)).cast("bigint").alias("edges"),
    )


def style_node_counts(g: Graph, labels: tuple[str, ...] = ("Artist", "Band")) -> DataFrame:
    """Nodes per (label, exact style); NULL style is a group of its own."""
    frames = [g.node_table(lbl).select("label", "style") for lbl in labels]
    styled = frames[0]
    for f in frames[1:]:
        styled = styled.unionAll(f)
    return styled.groupBy("label", "style").agg(F.count(F.lit(1)).alias("nodes"))


def band_style_links(g: Graph) -> DataFrame:
    """Member edges counted by (member style, band style)."""
    e = g.edges_between("Artist", "Band", "PartOf").select("src", "dst")
    a = g.node_table("Artist").select(F.col("id").alias("src"), F.col("style").alias("artist_style"))
    b = g.node_table("Band").select(F.col("id").alias("dst"), F.col("style").alias("band_style"))
    return (
        e.join(a, "src").join(b, "dst")
        .groupBy("artist_style", "band_style")
        .agg(F.count(F.lit(1)).alias("edges"))
    )


def style_affinity(g: Graph) -> DataFrame:
    """Member edges per (artist style, band style) and how far they exceed chance.

    Only edges whose artist and band both have a style count. ``lift`` is
    edges * all / (artist_style_edges * band_style_edges): 1 when the two
    styles meet as often as independent choices would make them, above 1
    when members of one style gather in bands of the other. The edges are
    joined and aggregated once; the per-style sums are windows over that
    small style-pair table and the total is a scalar subquery on it.
    """
    links = band_style_links(g).filter(
        F.col("artist_style").isNotNull() & F.col("band_style").isNotNull()
    )
    total = links.select(F.sum("edges")).scalar()
    by_artist = F.sum("edges").over(Window.partitionBy("artist_style"))
    by_band = F.sum("edges").over(Window.partitionBy("band_style"))
    marg = links.select(
        "artist_style", "band_style", "edges",
        by_artist.alias("artist_style_edges"), by_band.alias("band_style_edges"),
    )
    return marg.select(
        "*",
        (F.col("edges").cast("double") * total  # as integers, large products would overflow
         / (F.col("artist_style_edges").cast("double") * F.col("band_style_edges"))).alias("lift"),
    )


def release_status_language_counts(g: Graph) -> DataFrame:
    """Release nodes per (status, language)."""
    return g.node_table("Release").groupBy("status", "language").agg(
        F.count(F.lit(1)).alias("releases")
    )


def release_collaborators(g: Graph) -> DataFrame:
    """Per Release node: distinct Artist and Band nodes credited on it (0 when none)."""
    e = g.edges_between(None, "Release", "CollaborateTo").select("src", "dst").distinct()
    per = e.groupBy(F.col("dst").alias("id")).agg(
        F.count(F.when(F.col("src").startswith("Artist:"), 1)).alias("artists"),
        F.count(F.when(F.col("src").startswith("Band:"), 1)).alias("bands"),
    )
    return g.node_table("Release").select("id", "name").join(per, "id", "left").select(
        "id", "name", F.coalesce("artists", F.lit(0)).cast("bigint").alias("artists"),
        F.coalesce("bands", F.lit(0)).cast("bigint").alias("bands"),
    )


def artist_band_counts(g: Graph) -> DataFrame:
    """Per Artist node: distinct Band nodes it is a member of, and its member edges."""
    e = g.edges_between("Artist", "Band", "PartOf")
    per = e.groupBy(F.col("src").alias("id")).agg(
        F.count_distinct("dst").alias("bands"), F.count(F.lit(1)).alias("edges")
    )
    return g.node_table("Artist").select("id", "name").join(per, "id", "left").select(
        "id", "name", F.coalesce("bands", F.lit(0)).cast("bigint").alias("bands"),
        F.coalesce("edges", F.lit(0)).cast("bigint").alias("edges"),
    )
