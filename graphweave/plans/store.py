"""Storing datasets and graphs: versioned, append-only, restartable.

Layout of a store folder ``root``::

    root/<dataset>/<attempt>/part-*.parquet   data of one write attempt
    root/_builds/<build>/<dataset>.json       a dataset that an unpublished build has finished
    root/_commits/<commit>.json               datasets that became readable together

Every write goes to a fresh attempt folder, and readers follow the commit
records only: per dataset, the newest attempt that a record names. So a
half-written attempt is never read, and overwriting never deletes anything.
Attempts that no record names can be purged by the store's owner. Records are
tiny and are written through Spark's own file systems, wherever the data goes.

A graph is stored as one dataset per node label and per edge definition, plus
the dropped edge candidates. One record publishes all of them, so that readers
see one whole version of the graph. A build that stopped before it was
published is continued from the datasets it had finished, and from no others.
"""

from __future__ import annotations

import json
import time
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from graphweave.functions.fs import read_texts, write_text
from graphweave.plans.graph import EdgeDefinition, Graph
from graphweave.plans.report import report_from_tables

UNRESOLVED_DATASET = "unresolved"


def dataset_name(text: str) -> str:
    """A folder-safe dataset name: 'PartOf:Artist->Band' -> 'PartOf__Artist__Band'."""
    return text.replace(":", "__").replace("->", "__")


@dataclass(frozen=True)
class Commit:
    dataset: str
    attempt: str
    info: dict


def _new_id() -> str:
    """Ids of attempts, builds and commits; later ones sort last."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"


def _records(spark: SparkSession, root: str) -> list[dict]:
    return sorted((json.loads(t) for t in read_texts(spark, f"{root}/_commits", ".json")), key=lambda r: r["id"])


def _commit(spark: SparkSession, root: str, datasets: list[Commit], build: str | None = None) -> None:
    record = {"id": _new_id(), "build": build, "datasets": [asdict(c) for c in datasets]}
    write_text(spark, f"{root}/_commits/{record['id']}.json", json.dumps(record))


def commits(spark: SparkSession, root: str) -> dict[str, Commit]:
    """The newest commit of every dataset in the store (empty for a new store)."""
    latest: dict[str, Commit] = {}
    for record in _records(spark, root):
        if record["build"]:  # a whole graph: nothing of the one before it stays
            latest = {name: c for name, c in latest.items() if "kind" not in c.info}
        latest.update({c["dataset"]: Commit(**c) for c in record["datasets"]})
    return latest


def _write_attempt(root: str, dataset: str, df: DataFrame, info: dict | None) -> Commit:
    attempt = _new_id()
    df.write.parquet(f"{root}/{dataset}/{attempt}")
    return Commit(dataset, attempt, info or {})


def write_together(spark: SparkSession, root: str, items: list[tuple[str, DataFrame, dict]]) -> None:
    """Write several datasets as concurrent Spark jobs; all become readable at once."""
    with ThreadPoolExecutor(max_workers=len(items)) as pool:
        _commit(spark, root, list(pool.map(lambda item: _write_attempt(root, *item), items)))


def write_dataset(spark: SparkSession, root: str, dataset: str, df: DataFrame,
                  info: dict | None = None) -> None:
    """Write ``df`` as the newest attempt of ``dataset``."""
    write_together(spark, root, [(dataset, df, info or {})])


def read_dataset(spark: SparkSession, root: str, dataset: str,
                 known: dict[str, Commit] | None = None) -> DataFrame:
    """The newest committed attempt of ``dataset``."""
    c = (known if known is not None else commits(spark, root)).get(dataset)
    if c is None:
        raise FileNotFoundError(f"no committed dataset {dataset!r} in {root}")
    return spark.read.parquet(f"{root}/{dataset}/{c.attempt}")


# ------------------------------------------------------------------ graphs

class Build:
    """One version of a graph in the making: stored dataset by dataset, published whole."""

    def __init__(self, spark: SparkSession, root: str, build: str | None = None):
        self.spark, self.root, self.id = spark, root, build or _new_id()
        texts = read_texts(spark, f"{root}/_builds/{build}", ".json") if build else []
        self.done = {c.dataset: c for c in (Commit(**json.loads(t)) for t in texts)}

    def write(self, items: list[tuple[str, DataFrame, dict]]) -> None:
        """Write the datasets that are not finished yet, as concurrent Spark jobs."""
        def one(item: tuple[str, DataFrame, dict]) -> Commit:
            c = _write_attempt(self.root, *item)
            write_text(self.spark, f"{self.root}/_builds/{self.id}/{c.dataset}.json",
                       json.dumps(asdict(c)))
            return c

        todo = [item for item in items if item[0] not in self.done]
        if todo:
            with ThreadPoolExecutor(max_workers=len(todo)) as pool:
                self.done.update({c.dataset: c for c in pool.map(one, todo)})

    def read(self, dataset: str) -> DataFrame:
        return read_dataset(self.spark, self.root, dataset, self.done)

    def publish(self) -> Graph:
        """Make this version the one that readers see, and return it."""
        _commit(self.spark, self.root, list(self.done.values()), self.id)
        return load_graph(self.spark, self.root)


def _stopped_build(spark: SparkSession, root: str) -> str | None:
    """The newest build, if it was started after the published one and never published."""
    started = [json.loads(t)["build"] for t in read_texts(spark, f"{root}/_builds", ".build.json")]
    published = [r["build"] for r in _records(spark, root) if r["build"]]
    newest = max(started, default="")
    return newest if newest > max(published, default="") else None


def begin_build(spark: SparkSession, root: str, mode: str = "errorifexists",
                resume: bool = False) -> Build | None:
    """The build to write a graph under ``root`` with; None when resuming finds it finished.

    ``mode``: 'errorifexists' fails when ``root`` holds a graph, unless that
    was wiped; 'overwrite' replaces it when the new one is published.
    ``resume=True`` continues a build that stopped part way.
    """
    if mode not in ("errorifexists", "overwrite"):
        raise ValueError("mode must be 'errorifexists' or 'overwrite'")
    stopped = _stopped_build(spark, root) if resume else None
    if stopped:
        return Build(spark, root, stopped)
    if any("kind" in c.info and not c.info.get("wiped") for c in commits(spark, root).values()):
        if resume:
            return None
        if mode == "errorifexists":
            raise FileExistsError(f"{root} already holds a stored graph; use mode='overwrite'")
    build = Build(spark, root)
    write_text(spark, f"{root}/_builds/{build.id}.build.json", json.dumps({"build": build.id}))
    return build


def graph_datasets(g: Graph) -> list[tuple[str, DataFrame, dict]]:
    out = [(f"node__{label}", df, {"kind": "node", "label": label}) for label, df in g.nodes.items()]
    for d, df in g.edges_by_definition.items():
        out.append((f"edge__{dataset_name(d.name)}", df, {
            "kind": "edge", "type": d.type, "src_label": d.src_label, "dst_label": d.dst_label,
            "properties": list(d.properties),
        }))
    if g.candidates_dropped is not None:
        out.append((UNRESOLVED_DATASET, g.candidates_dropped, {"kind": "unresolved"}))
    return out


def store_graph(g: Graph, root: str, mode: str = "errorifexists",
                resume: bool = False) -> Graph:
    """Store ``g`` under ``root`` and return the stored graph; see ``begin_build``."""
    spark = next(iter(g.nodes.values())).sparkSession
    build = begin_build(spark, root, mode, resume)
    if build is None:
        return load_graph(spark, root)
    build.write(graph_datasets(g))
    return build.publish()


def wipe(spark: SparkSession, root: str) -> Graph:
    """Leave an empty graph of the same datasets, which a new build may replace."""
    build = begin_build(spark, root, "overwrite")
    build.write([(name, df.limit(0), info | {"wiped": True})
                 for name, df, info in graph_datasets(load_graph(spark, root))])
    return build.publish()


def load_graph(spark: SparkSession, root: str) -> Graph:
    """The graph stored under ``root`` (its newest published version)."""
    done = commits(spark, root)
    nodes, edges, dropped = {}, {}, None
    for dataset in sorted(done):
        info = done[dataset].info
        if "kind" not in info:
            continue
        df = read_dataset(spark, root, dataset, done)
        if info["kind"] == "node":
            nodes[info["label"]] = df
        elif info["kind"] == "edge":
            d = EdgeDefinition(info["type"], info["src_label"], info["dst_label"],
                               tuple(info["properties"]))
            edges[d] = df
        else:
            dropped = df
    if not nodes:
        raise FileNotFoundError(f"no stored graph in {root}")
    return Graph(nodes=nodes, edges_by_definition=edges, candidates_dropped=dropped)


def stored_report(spark: SparkSession, root: str) -> DataFrame:
    """kind, name, rows, unresolved of the graph stored under ``root``."""
    g = load_graph(spark, root)
    return report_from_tables(g.nodes, g.edges_by_definition, g.candidates_dropped)


def build_and_store(g: Graph, root: str, mode: str = "errorifexists") -> DataFrame:
    """Store ``g`` and return its load report, counted from the stored datasets."""
    stored = store_graph(g, root, mode)
    return report_from_tables(stored.nodes, stored.edges_by_definition, stored.candidates_dropped)


def resume_build(g: Graph, root: str) -> DataFrame:
    """Finish a stopped build of ``g`` under ``root`` and return the load report."""
    stored = store_graph(g, root, resume=True)
    return report_from_tables(stored.nodes, stored.edges_by_definition, stored.candidates_dropped)


# ------------------------------------------------------------------ keyed tables

def write_keyed(df: DataFrame, table: str, path: str, key: str = "id",
                buckets: int | None = None) -> DataFrame:
    """Store ``df`` as a table bucketed and sorted by ``key`` and return it.

    Later joins and aggregations on ``key`` against another table bucketed
    the same way read co-located buckets and skip the shuffle; lookups on
    ``key`` prune to one bucket.
    """
    spark = df.sparkSession
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # One task per bucket, so one file per bucket.
    df.repartition(n, key).write.bucketBy(n, key).sortBy(key).option("path", path).saveAsTable(table)
    return spark.table(table)


# ------------------------------------------------------------------ upserts

def upsert(current: DataFrame, changed_keys: DataFrame, replacements: DataFrame,
           key: str) -> DataFrame:
    """Rows of ``current`` whose key did not change, plus the replacement rows.

    ``changed_keys`` lists every key touched by the change (updated,
    inserted or deleted); ``replacements`` holds the new rows of those keys
    that still exist. Keys absent from ``replacements`` are removed.
    """
    kept = current.join(changed_keys.select(key).distinct(), key, "left_anti")
    return kept.select(*current.columns).unionByName(replacements.select(*current.columns))
