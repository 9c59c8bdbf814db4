"""Reading the catalogue and other row sources."""

from graphweave.sources.catalog import (
    CATALOGUE_TABLES,
    SCHEMAS,
    Catalog,
    catalog_from_frames,
    load_catalog,
    read_table,
    read_track_feed,
)
from graphweave.sources.sql import jdbc_source, sql_source

__all__ = [
    "CATALOGUE_TABLES", "SCHEMAS", "Catalog", "catalog_from_frames", "load_catalog",
    "read_table", "read_track_feed", "jdbc_source", "sql_source",
]
