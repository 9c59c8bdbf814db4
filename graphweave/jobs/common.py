"""Shared pieces of the jobs: reading the catalogue and building the graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from graphweave.operators import tags as tag_ops
from graphweave.plans import music
from graphweave.plans.graph import Graph
from graphweave.sources.catalog import Catalog, load_catalog

UNKNOWN_PERFORMER_NAME = "[unknown]"


def catalog(spark: SparkSession, folder: str) -> Catalog:
    return load_catalog(spark, folder)


def graph(spark: SparkSession, folder: str) -> Graph:
    return music.music_graph(catalog(spark, folder))


def popular(cat: Catalog) -> DataFrame:
    return tag_ops.popular_tags(cat.artist, cat.artist_tag, cat.tag)
