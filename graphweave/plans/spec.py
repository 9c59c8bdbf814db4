"""Graphs described by a spec: node and relation definitions written in SQL.

A spec is a dict (or its JSON text)::

    {"nodes": [{"label": "Artist", "sql": "SELECT ...", "metadata": ["iddb", "name", ...]}],
     "relations": [{"label": "PartOf", "sql": "SELECT ...", "srcNode": "Artist",
                    "srcField": "iddb", "dstNode": "Band", "dstField": "iddb",
                    "property": "comment"}]}

Node queries name their columns by position with ``metadata``; the first
property is the node key, and ``id`` is ``"<label>:<key>"``. A length
mismatch between the columns and the names is an error, unless
``compat=True``, which names by position, leaves unnamed columns out and sets
names without a column to NULL (as the original loader did).

Relation queries return (source key, property, target key) in their first
three columns; further columns are ignored. The ends are found by matching
``srcField`` of ``srcNode`` nodes and ``dstField`` of ``dstNode`` nodes: no
match means no edge, several matches mean several edges. Definitions may
share an edge type. The SQL runs with ``spark.sql`` over whatever views are
registered, so Catalyst optimises each definition like any other query, or
with a function of the caller, such as one that reads from a database with
``graphweave.sources.sql.jdbc_source``.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphweave.functions.ids import node_id
from graphweave.plans import store
from graphweave.plans.graph import EdgeDefinition, Graph

SqlSource = Callable[[str], DataFrame]


def _parse(spec) -> dict:
    return json.loads(spec) if isinstance(spec, str) else spec


def spec_nodes(source: SqlSource, definition: dict, compat: bool = False) -> DataFrame:
    """The node table of one node definition."""
    df = source(definition["sql"])
    names = list(definition["metadata"])
    label = definition["label"]
    if len(df.columns) != len(names) and not compat:
        raise ValueError(
            f"node {label!r}: query returns {len(df.columns)} columns for {len(names)} property names"
        )
    cols = [F.col(f"`{c}`").alias(n) for c, n in zip(df.columns, names)]
    cols += [F.lit(None).cast("string").alias(n) for n in names[len(df.columns):]]
    named = df.select(*cols)
    return named.select(node_id(label, names[0]).alias("id"), F.lit(label).alias("label"), *names)


def _dropped(cand: DataFrame, name: str, missing) -> DataFrame:
    return cand.select(
        F.lit(name).alias("definition"), F.col("_src_key").cast("string").alias("src_key"),
        F.col("_dst_key").cast("string").alias("dst_key"),
        F.col("_prop").cast("string").alias("property"), missing.alias("missing"),
    )


def _relation(source: SqlSource, r: dict, nodes: dict[str, DataFrame]):
    d = EdgeDefinition(r["label"], r["srcNode"], r["dstNode"], (r.get("property", "comment"),))
    prop = d.properties[0]
    raw = source(r["sql"])
    c0, c1, c2 = raw.columns[:3]
    cand = raw.select(
        F.col(f"`{c0}`").alias("_src_key"), F.col(f"`{c1}`").alias("_prop"),
        F.col(f"`{c2}`").alias("_dst_key"),
    )
    src, dst = nodes.get(d.src_label), nodes.get(d.dst_label)
    if src is None or dst is None:
        edges = cand.limit(0).select(
            F.lit(None).cast("string").alias("src"), F.lit(None).cast("string").alias("dst"),
            F.lit(d.type).alias("type"), F.col("_prop").alias(prop),
        )
        return d, edges, _dropped(cand, d.name, F.lit("both"))
    s = src.select(F.col(r["srcField"]).alias("_src_key"), F.col("id").alias("src"))
    t = dst.select(F.col(r["dstField"]).alias("_dst_key"), F.col("id").alias("dst"))
    edges = cand.join(s, "_src_key").join(t, "_dst_key").select(
        "src", "dst", F.lit(d.type).alias("type"), F.col("_prop").alias(prop)
    )
    s_ok = s.select("_src_key").distinct().withColumn("_s", F.lit(True))
    t_ok = t.select("_dst_key").distinct().withColumn("_t", F.lit(True))
    flagged = cand.join(s_ok, "_src_key", "left").join(t_ok, "_dst_key", "left")
    missing = (
        F.when(F.col("_s").isNull() & F.col("_t").isNull(), "both")
        .when(F.col("_s").isNull(), "src").otherwise("dst")
    )
    return d, edges, _dropped(flagged.filter(F.col("_s").isNull() | F.col("_t").isNull()), d.name, missing)


def build_graph(spark: SparkSession, spec, compat: bool = False, source: SqlSource | None = None,
                nodes: dict[str, DataFrame] | None = None) -> Graph:
    """Build all node sets of ``spec``, then all its relations, lazily.

    ``source`` gives the rows of a definition's SQL; by default ``spark.sql`` does. ``nodes`` are
    node tables that exist already. A graph that is to be stored is better made by ``import_graph``,
    as each table here runs the SQL it rests on again.
    """
    source = source or spark.sql
    s = _parse(spec)
    nodes = dict(nodes or {})
    for n in s["nodes"]:
        df = spec_nodes(source, n, compat)
        nodes[n["label"]] = nodes[n["label"]].unionByName(df) if n["label"] in nodes else df
    edges: dict[EdgeDefinition, DataFrame] = {}
    dropped = []
    for r in s.get("relations", []):
        d, e, x = _relation(source, r, nodes)
        edges[d] = edges[d].unionByName(e) if d in edges else e
        dropped.append(x)
    return Graph(
        nodes=nodes, edges_by_definition=edges,
        candidates_dropped=reduce(lambda a, b: a.unionAll(b), dropped) if dropped else None,
    )


def import_graph(spark: SparkSession, spec, root: str, source: SqlSource | None = None,
                 mode: str = "errorifexists") -> DataFrame:
    """Store the graph of ``spec`` under ``root``, sending each SQL text to ``source`` once.

    Nodes go straight to their datasets. What a relation query returns is kept below ``root``, so
    that its edges, and the candidates that are none, are found there and among the stored nodes.
    Returns one row per definition: position, kind, name, fetched and stored rows.
    """
    source = source or spark.sql
    s, build = _parse(spec), store.begin_build(spark, root, mode)
    nodes: dict[str, DataFrame] = {}
    for n in s["nodes"]:
        df = spec_nodes(source, n)
        nodes[n["label"]] = nodes[n["label"]].unionByName(df) if n["label"] in nodes else df
    items = store.graph_datasets(Graph(nodes, {}))
    build.write(items)
    stored = {info["label"]: build.read(name) for name, _, info in items}

    fetched: dict[str, DataFrame] = {}
    for r in s.get("relations", []):
        if r["sql"] not in fetched:
            path = f"{root}/_fetched/{build.id}/{len(fetched)}"
            source(r["sql"]).write.parquet(path)
            fetched[r["sql"]] = spark.read.parquet(path)
    g = build_graph(spark, {"nodes": [], "relations": s.get("relations", [])}, source=fetched.__getitem__, nodes=stored)
    build.write([x for x in store.graph_datasets(g) if x[2]["kind"] != "node"])
    build.publish()

    edges = {d.name: build.read(f"edge__{store.dataset_name(d.name)}") for d in g.definitions()}
    report = [("node", label, df, df) for label, df in stored.items()]
    for r in s.get("relations", []):
        name = EdgeDefinition(r["label"], r["srcNode"], r["dstNode"], ()).name
        report.append(("edge", name, fetched[r["sql"]], edges[name]))
    counts = [df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(i).alias("position"), F.lit(kind).alias("kind"), F.lit(name).alias("name"),
                                                         F.lit(what).alias("what"), "n")
              for i, (kind, name, *both) in enumerate(report, 1) for what, df in zip(("fetched", "stored"), both)]
    return reduce(DataFrame.unionAll, counts).groupBy("position", "kind", "name").agg(
        *(F.sum(F.when(F.col("what") == x, F.col("n"))).alias(x) for x in ("fetched", "stored")))
