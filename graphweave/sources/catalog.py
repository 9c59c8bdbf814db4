"""Catalogue tables with declared schemas.

Every table is read with an explicit ``StructType`` so that a file whose types
drift fails at read time instead of silently changing results, and so that no
job pays for schema inference. Reading is lazy: a job that needs two columns of
``artist`` only scans those two (Parquet column pruning), and filters written
on the DataFrames reach the scan as pushed-down predicates.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L = T.LongType()
_I = T.IntegerType()
_S = T.StringType()
_TS = T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "artist": _schema(
        ("id", _L), ("name", _S), ("sort_name", _S), ("begin_date_year", _I),
        ("type", _I), ("gender", _I), ("comment", _S), ("last_updated", _TS),
    ),
    "l_artist_artist": _schema(
        ("entity0", _L), ("entity1", _L), ("entity0_credit", _S),
        ("entity1_credit", _S), ("last_updated", _TS),
    ),
    "tag": _schema(("id", _L), ("name", _S), ("ref_count", _I)),
    "artist_tag": _schema(("artist", _L), ("tag", _L), ("count", _I)),
    "annotation": _schema(("id", _L), ("text", _S)),
    "artist_annotation": _schema(("artist", _L), ("annotation", _L)),
    "artist_credit": _schema(
        ("id", _L), ("name", _S), ("artist_count", _I), ("ref_count", _I)
    ),
    "artist_credit_name": _schema(
        ("artist_credit", _L), ("position", _I), ("artist", _L), ("name", _S),
        ("join_phrase", _S),
    ),
    "releases": _schema(
        ("id", _L), ("name", _S), ("artist_credit", _L), ("barcode", _S),
        ("status", _I), ("language", _I), ("last_updated", _TS),
    ),
    "release_status": _schema(("id", _I), ("name", _S)),
    "languages": _schema(("id", _I), ("name", _S)),
    "r_track_artist": _schema(("track_id", _S), ("artist", _L), ("added_at", _TS)),
}

# The eleven tables the graph is built from; the track feed is separate.
CATALOGUE_TABLES = (
    "artist", "l_artist_artist", "tag", "artist_tag", "annotation",
    "artist_annotation", "artist_credit", "artist_credit_name", "releases",
    "release_status", "languages",
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one catalogue table ``<folder>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Catalog:
    """The music catalogue as lazy DataFrames, one attribute per table."""

    artist: DataFrame
    l_artist_artist: DataFrame
    tag: DataFrame
    artist_tag: DataFrame
    annotation: DataFrame
    artist_annotation: DataFrame
    artist_credit: DataFrame
    artist_credit_name: DataFrame
    releases: DataFrame
    release_status: DataFrame
    languages: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in CATALOGUE_TABLES}

    def replace(self, **tables: DataFrame) -> "Catalog":
        """A copy with some tables swapped, e.g. a filtered ``artist``."""
        current = self.tables()
        current.update(tables)
        return Catalog(**current)

    def register_views(self, prefix: str = "") -> None:
        """Expose every table to ``spark.sql`` as a temporary view."""
        for name, df in self.tables().items():
            df.createOrReplaceTempView(prefix + name)


def load_catalog(spark: SparkSession, folder: str) -> Catalog:
    """Read the eleven catalogue tables from ``folder``."""
    return Catalog(**{name: read_table(spark, folder, name) for name in CATALOGUE_TABLES})


def catalog_from_frames(frames: dict[str, DataFrame]) -> Catalog:
    """Build a catalogue from DataFrames already in hand (tests, other sources).

    Each frame is cast to the declared schema so downstream code sees the
    same types whatever produced the rows.
    """
    out = {}
    for name in CATALOGUE_TABLES:
        df = frames[name]
        out[name] = df.select(
            [df[f.name].cast(f.dataType).alias(f.name) for f in SCHEMAS[name].fields]
        )
    return Catalog(**out)


def read_track_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Read the track-credit feed ``r_track_artist`` with its declared schema."""
    return read_table(spark, folder, "r_track_artist")
