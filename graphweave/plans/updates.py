"""Incremental upkeep of stored Artist nodes.

Performer rows carry ``last_updated``. ``upsert_artist_nodes`` rebuilds the
nodes of only the performers changed since a watermark (with their tags and
notes from the whole catalogue), removes every changed performer from the
stored nodes and adds back those that still qualify as Artist nodes: new
ones are inserted, changed ones replaced, and performers whose type no longer
qualifies disappear. The result is committed as a new version of the
dataset, so readers switch atomically and a failed merge leaves the previous
version in place.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphweave.operators.nodes import artist_nodes
from graphweave.plans import store
from graphweave.sources.catalog import Catalog

ARTIST_DATASET = "node__Artist"


def changed_artists(cat: Catalog, since: dt.datetime) -> DataFrame:
    """Performer rows updated at or after ``since``."""
    return cat.artist.filter(F.col("last_updated") >= F.lit(since))


def upsert_artist_nodes(spark: SparkSession, root: str, cat: Catalog,
                        since: dt.datetime) -> DataFrame:
    """Merge performers changed since ``since`` into the stored Artist nodes."""
    changed = changed_artists(cat, since)
    replacements = artist_nodes(cat.replace(artist=changed))
    current = store.read_dataset(spark, root, ARTIST_DATASET)
    merged = store.upsert(current, changed.select(F.col("id").alias("iddb")), replacements, "iddb")
    store.write_dataset(spark, root, ARTIST_DATASET, merged, {"kind": "node", "label": "Artist"})
    return store.read_dataset(spark, root, ARTIST_DATASET)
