"""Jobs that shape the catalogue: tag views, notes, nodes, edges, load report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from graphweave.jobs.common import catalog as _cat
from graphweave.jobs.common import graph as _graph
from graphweave.jobs.common import popular as _popular
from graphweave.operators import annotations as notes_ops
from graphweave.operators import links as link_ops
from graphweave.operators import nodes as node_ops
from graphweave.operators import tags as tag_ops
from graphweave.plans import music
from graphweave.plans.report import load_report as _load_report


# ---------------------------------------------------------------- table views

def member_links(spark: SparkSession, folder: str) -> DataFrame:
    """Every link between two known performers, both ends described."""
    cat = _cat(spark, folder)
    return link_ops.member_links(cat.artist, cat.l_artist_artist)


def popular_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Performers' votes for tags used more than 10000 times, in listing order."""
    return tag_ops.order_popular_tags(_popular(_cat(spark, folder)))


def max_tag_votes(spark: SparkSession, folder: str) -> DataFrame:
    """Highest popular-tag vote count per performer."""
    return tag_ops.max_tag_votes(_popular(_cat(spark, folder)))


def max_tag_popularity(spark: SparkSession, folder: str) -> DataFrame:
    """Highest tag popularity per performer and vote count."""
    return tag_ops.max_tag_popularity(_popular(_cat(spark, folder)))


def top_tag(spark: SparkSession, folder: str) -> DataFrame:
    """Each performer's single style tag."""
    return tag_ops.top_tag(_popular(_cat(spark, folder)))


def top_tag_compat(spark: SparkSession, folder: str) -> DataFrame:
    """The older single-tag view, ties and repeats included."""
    return tag_ops.top_tag_compat(_popular(_cat(spark, folder)))


def tied_top_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Performers whose top tag is tied."""
    return tag_ops.tied_top_tags(_popular(_cat(spark, folder)))


def style_tag_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Tag names that differ only in case, spacing or Unicode form."""
    return tag_ops.style_tag_variants(_cat(spark, folder).tag)


def concat_annotations(spark: SparkSession, folder: str) -> DataFrame:
    """Each performer's notes joined into one text."""
    cat = _cat(spark, folder)
    return notes_ops.concat_annotations(cat.artist, cat.artist_annotation, cat.annotation)


# ---------------------------------------------------------------- nodes, edges

def artist_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Artist nodes of the default graph."""
    return node_ops.artist_nodes(_cat(spark, folder))


def artist_nodes_compat(spark: SparkSession, folder: str) -> DataFrame:
    """Artist node rows as the original loader produced them."""
    return node_ops.artist_nodes(_cat(spark, folder), compat=True)


def band_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Band nodes of the default graph."""
    return node_ops.band_nodes(_cat(spark, folder))


def band_nodes_compat(spark: SparkSession, folder: str) -> DataFrame:
    """Band node rows as the original loader produced them."""
    return node_ops.band_nodes(_cat(spark, folder), compat=True)


def release_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Release nodes of the default graph."""
    return node_ops.release_nodes(_cat(spark, folder))


def release_nodes_compat(spark: SparkSession, folder: str) -> DataFrame:
    """Release node rows under the original loader's property names."""
    return node_ops.release_nodes(_cat(spark, folder), compat=True)


def membership_edges(spark: SparkSession, folder: str) -> DataFrame:
    """PartOf edges from member Artists to Bands."""
    return music.membership_edges(_cat(spark, folder))


def artist_collaboration_edges(spark: SparkSession, folder: str) -> DataFrame:
    """CollaborateTo edges from Artists to multi-performer Releases."""
    return music.artist_collaboration_edges(_cat(spark, folder))


def band_collaboration_edges(spark: SparkSession, folder: str) -> DataFrame:
    """CollaborateTo edges from Bands to multi-performer Releases."""
    return music.band_collaboration_edges(_cat(spark, folder))


def graph_vertices(spark: SparkSession, folder: str) -> DataFrame:
    """All nodes of the default graph in one table."""
    return _graph(spark, folder).vertices()


def graph_edges(spark: SparkSession, folder: str) -> DataFrame:
    """All edges of the default graph in one table."""
    return _graph(spark, folder).edges()


def unresolved_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Edge candidates dropped because an end is not a node of the right label."""
    return music.unresolved_edges(_cat(spark, folder))


def load_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per node label and edge definition, with dropped candidates."""
    return _load_report(_graph(spark, folder))
