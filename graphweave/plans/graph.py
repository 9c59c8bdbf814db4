"""The property graph as DataFrames.

A ``Graph`` holds one DataFrame per node label and one per edge definition.

* Node tables: ``id`` (``"<Label>:<key>"``, unique), ``label``, then typed
  properties of that label.
* Edge tables: ``src``, ``dst`` (node ids), ``type``, then the edge's
  properties. Several definitions may share an edge type (CollaborateTo from
  artists and from bands), and the graph is a multigraph: parallel edges
  between the same two nodes are kept.

``vertices()`` and ``edges()`` give the union views. Queries that name a
label read only that label's table, so label filters prune whole datasets
instead of scanning every node.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class EdgeDefinition:
    """One edge dataset: its type, end labels and the property it carries."""

    type: str
    src_label: str
    dst_label: str
    properties: tuple[str, ...]

    @property
    def name(self) -> str:
        return f"{self.type}:{self.src_label}->{self.dst_label}"


def _union_columns(frames: list[DataFrame]) -> list[tuple[str, str]]:
    """Column names in order of first appearance, checking that types agree."""
    seen: dict[str, str] = {}
    for df in frames:
        for f in df.schema.fields:
            t = f.dataType.simpleString()
            if f.name in seen and seen[f.name] != t:
                raise TypeError(
                    f"property {f.name!r} has type {seen[f.name]} in one table and {t} in another"
                )
            seen.setdefault(f.name, t)
    return list(seen.items())


def union_by_name(frames: list[DataFrame]) -> DataFrame:
    """Bag union of tables whose columns may differ; missing columns become NULL."""
    columns = _union_columns(frames)
    aligned = [
        df.select(
            [F.col(n) if n in df.columns else F.lit(None).cast(t).alias(n) for n, t in columns]
        )
        for df in frames
    ]
    return reduce(lambda a, b: a.unionAll(b), aligned)


@dataclass
class Graph:
    """Node tables by label and edge tables by definition."""

    nodes: dict[str, DataFrame]
    edges_by_definition: dict[EdgeDefinition, DataFrame]
    candidates_dropped: DataFrame | None = field(default=None)
    # Optional cheap views of the nodes with only id, label and name, for
    # jobs that need no other property (degrees, searches over all vertices).
    slim_nodes: dict[str, DataFrame] | None = field(default=None)

    @property
    def labels(self) -> list[str]:
        return list(self.nodes)

    def node_table(self, label: str) -> DataFrame:
        """Nodes of one label; an unknown label gives an empty table, not an error."""
        if label in self.nodes:
            return self.nodes[label]
        return self.vertices().filter(F.lit(False))

    def vertices(self) -> DataFrame:
        """All nodes, every property column of every label (NULL where absent)."""
        return union_by_name(list(self.nodes.values()))

    def vertex_index(self) -> DataFrame:
        """id, label, name of every vertex, from the cheap views when available."""
        if self.slim_nodes is not None:
            return reduce(lambda a, b: a.unionAll(b),
                          [df.select("id", "label", "name") for df in self.slim_nodes.values()])
        return self.vertices().select("id", "label", "name")

    def edges(self, type: str | None = None) -> DataFrame:
        """All edges (or those of one type), every property column."""
        frames = [df for d, df in self.edges_by_definition.items() if type is None or d.type == type]
        if not frames:
            return union_by_name(list(self.edges_by_definition.values())).filter(F.lit(False))
        return union_by_name(frames)

    def edges_between(self, src_label: str | None = None, dst_label: str | None = None,
                      type: str | None = None) -> DataFrame:
        """Edges whose definitions match the given end labels and type."""
        frames = [
            df for d, df in self.edges_by_definition.items()
            if (src_label is None or d.src_label == src_label)
            and (dst_label is None or d.dst_label == dst_label)
            and (type is None or d.type == type)
        ]
        if not frames:
            return self.edges().filter(F.lit(False))
        return union_by_name(frames)

    def definitions(self) -> list[EdgeDefinition]:
        return list(self.edges_by_definition)

    def replace_tables(self, nodes: dict[str, DataFrame],
                       edges: dict[EdgeDefinition, DataFrame]) -> "Graph":
        return Graph(nodes=nodes, edges_by_definition=edges,
                     candidates_dropped=self.candidates_dropped)

    def with_slim_nodes(self, slim: dict[str, DataFrame]) -> "Graph":
        return Graph(nodes=self.nodes, edges_by_definition=self.edges_by_definition,
                     candidates_dropped=self.candidates_dropped, slim_nodes=slim)
