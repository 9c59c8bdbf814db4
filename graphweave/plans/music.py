"""The music graph built from the catalogue.

Default graph:

* nodes Artist, Band, Release (see ``graphweave.operators.nodes``);
* ``PartOf``        Artist -> Band,    property ``comment`` (the group credit);
* ``CollaborateTo`` Artist -> Release, property ``refcount`` (credit use count);
* ``CollaborateTo`` Band -> Release,   the same candidates resolved for bands.

The earlier variant (``band_graph``) has the same nodes, ``PART`` edges from
members to bands and ``COLAB`` edges from bands to releases only.

Everything here is lazy: building a graph composes Catalyst plans and reads
nothing until a query or a store runs.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphweave.functions.ids import node_id
from graphweave.operators.edges import (
    collaboration_candidates,
    membership_candidates,
    resolve,
    unresolved,
)
from graphweave.operators.nodes import (
    artist_node_keys,
    artist_nodes,
    band_node_keys,
    band_nodes,
    release_node_keys,
    release_nodes,
)
from graphweave.plans import store
from graphweave.plans.graph import EdgeDefinition, Graph
from graphweave.sources.catalog import Catalog

PART_OF_DEF = EdgeDefinition("PartOf", "Artist", "Band", ("comment",))
ARTIST_COLLAB_DEF = EdgeDefinition("CollaborateTo", "Artist", "Release", ("refcount",))
BAND_COLLAB_DEF = EdgeDefinition("CollaborateTo", "Band", "Release", ("refcount",))
PART_DEF = EdgeDefinition("PART", "Artist", "Band", ("comment",))
COLAB_DEF = EdgeDefinition("COLAB", "Band", "Release", ("refcount",))


@dataclass
class Parts:
    """Inputs shared by the edge definitions: node keys and edge candidates.

    By default everything is derived lazily from the catalogue. A build that
    has already stored its nodes passes the stored keys instead, and may pass
    persisted candidates, so several edge datasets written together do not
    each recompute them.
    """

    cat: Catalog
    keys: dict[str, DataFrame] | None = None
    membership: DataFrame | None = None
    collaboration: DataFrame | None = None

    def key(self, label: str) -> DataFrame:
        if self.keys is not None:
            return self.keys[label]
        return {"Artist": artist_node_keys, "Band": band_node_keys,
                "Release": release_node_keys}[label](self.cat)

    def members(self) -> DataFrame:
        return self.membership if self.membership is not None else membership_candidates(self.cat)

    def credits(self) -> DataFrame:
        return self.collaboration if self.collaboration is not None else collaboration_candidates(self.cat)


def _parts(cat: Catalog | Parts) -> Parts:
    return cat if isinstance(cat, Parts) else Parts(cat)


def membership_edges(cat: Catalog | Parts, edge_type: str = "PartOf") -> DataFrame:
    """Edges from each member Artist to its Band, one per distinct group credit."""
    p = _parts(cat)
    return resolve(p.members(), "member_id", "Artist", p.key("Artist"),
                   "group_id", "Band", p.key("Band"), edge_type, "comment")


def artist_collaboration_edges(cat: Catalog | Parts, edge_type: str = "CollaborateTo") -> DataFrame:
    """Edges from each Artist on a multi-performer release to that Release."""
    p = _parts(cat)
    return resolve(p.credits(), "artist", "Artist", p.key("Artist"),
                   "release_id", "Release", p.key("Release"), edge_type, "refcount")


def band_collaboration_edges(cat: Catalog | Parts, edge_type: str = "CollaborateTo") -> DataFrame:
    """Edges from each Band on a multi-performer release to that Release."""
    p = _parts(cat)
    return resolve(p.credits(), "artist", "Band", p.key("Band"),
                   "release_id", "Release", p.key("Release"), edge_type, "refcount")


def _dropped_membership(p: Parts, name: str) -> DataFrame:
    return unresolved(p.members(), name, "member_id", p.key("Artist"), "group_id", p.key("Band"), "comment")


def _dropped_collab(p: Parts, name: str, src_label: str) -> DataFrame:
    return unresolved(p.credits(), name, "artist", p.key(src_label), "release_id", p.key("Release"),
                      "refcount")


def unresolved_edges(cat: Catalog | Parts) -> DataFrame:
    """Edge candidates of the default graph that produced no edge, per definition."""
    p = _parts(cat)
    parts = [
        _dropped_membership(p, PART_OF_DEF.name),
        _dropped_collab(p, ARTIST_COLLAB_DEF.name, "Artist"),
        _dropped_collab(p, BAND_COLLAB_DEF.name, "Band"),
    ]
    return reduce(lambda a, b: a.unionAll(b), parts)


def _nodes(cat: Catalog) -> dict[str, DataFrame]:
    return {"Artist": artist_nodes(cat), "Band": band_nodes(cat), "Release": release_nodes(cat)}


def slim_nodes(cat: Catalog | Parts) -> dict[str, DataFrame]:
    """id, label, iddb, name of each label's nodes, without tags and notes."""
    p = _parts(cat)
    out = {}
    for label, source in (("Artist", p.cat.artist), ("Band", p.cat.artist),
                          ("Release", p.cat.releases)):
        keys = p.key(label)
        out[label] = source.select(F.col("id").alias("iddb"), "name").join(keys, "iddb", "left_semi").select(
            node_id(label, "iddb").alias("id"), F.lit(label).alias("label"), "iddb", "name")
    return out


def music_graph(cat: Catalog | Parts) -> Graph:
    """The default graph of the catalogue."""
    p = _parts(cat)
    return Graph(
        nodes=_nodes(p.cat),
        edges_by_definition={
            PART_OF_DEF: membership_edges(p),
            ARTIST_COLLAB_DEF: artist_collaboration_edges(p),
            BAND_COLLAB_DEF: band_collaboration_edges(p),
        },
        candidates_dropped=unresolved_edges(p),
        slim_nodes=slim_nodes(p),
    )


def band_graph(cat: Catalog | Parts) -> Graph:
    """The earlier graph: PART member edges and COLAB band-to-release edges only."""
    p = _parts(cat)
    dropped = reduce(lambda a, b: a.unionAll(b), [
        _dropped_membership(p, PART_DEF.name),
        _dropped_collab(p, COLAB_DEF.name, "Band"),
    ])
    return Graph(
        nodes=_nodes(p.cat),
        edges_by_definition={
            PART_DEF: membership_edges(p, "PART"),
            COLAB_DEF: band_collaboration_edges(p, "COLAB"),
        },
        candidates_dropped=dropped,
    )


def store_music_graph(cat: Catalog, root: str, mode: str = "errorifexists", resume: bool = False,
                      variant: Callable[[Parts], Graph] = music_graph) -> Graph:
    """Store a music graph in two stages: nodes, then edges against the stored nodes.

    Nodes of all labels are written together; the edge datasets (and the
    dropped candidates) are then resolved against the keys read back from the
    stored nodes, with the shared candidates persisted for that stage only.
    ``mode`` and ``resume`` are as in ``store.begin_build``.
    """
    spark = cat.artist.sparkSession
    build = store.begin_build(spark, root, mode, resume)
    if build is None:
        return store.load_graph(spark, root)
    node_items = store.graph_datasets(Graph(nodes=_nodes(cat), edges_by_definition={}))
    build.write(node_items)
    keys = {info["label"]: build.read(name).select("iddb") for name, _, info in node_items}
    members = membership_candidates(cat).persist(StorageLevel.MEMORY_AND_DISK)
    credits = collaboration_candidates(cat).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        full = variant(Parts(cat, keys, members, credits))
        build.write([i for i in store.graph_datasets(full) if not i[0].startswith("node__")])
    finally:
        members.unpersist()
        credits.unpersist()
    return build.publish()
