"""Catalogue quality: promise checks, dropped releases, inconsistent credits.

``validate_catalogue`` checks each table for NULL keys, repeated keys,
repeated rows and references to missing rows, and reports the offending row
count per (table, check). Each check is an aggregate or an anti/outer join
over one table, all combined into one report plan; nothing is collected.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphweave.sources.catalog import Catalog

# Key columns per table (tables without a key are absent).
KEYS: dict[str, tuple[str, ...]] = {
    "artist": ("id",),
    "tag": ("id",),
    "artist_tag": ("artist", "tag"),
    "annotation": ("id",),
    "artist_annotation": ("artist", "annotation"),
    "artist_credit": ("id",),
    "artist_credit_name": ("artist_credit", "position"),
    "releases": ("id",),
    "release_status": ("id",),
    "languages": ("id",),
}

# References: (table, column) -> (referenced table, referenced column).
REFERENCES: dict[str, tuple[tuple[str, str, str], ...]] = {
    "l_artist_artist": (("entity0", "artist", "id"), ("entity1", "artist", "id")),
    "artist_tag": (("artist", "artist", "id"), ("tag", "tag", "id")),
    "artist_annotation": (("artist", "artist", "id"), ("annotation", "annotation", "id")),
    "artist_credit_name": (("artist_credit", "artist_credit", "id"), ("artist", "artist", "id")),
    "releases": (
        ("artist_credit", "artist_credit", "id"), ("status", "release_status", "id"),
        ("language", "languages", "id"),
    ),
}

# Reference columns that may legitimately be NULL.
NULLABLE_REFERENCES = {("releases", "status"), ("releases", "language")}


def _report(table: str, check: str, count_col) -> DataFrame:
    return count_col.select(F.lit(table).alias("table_name"), F.lit(check).alias("check_name"),
                            F.col("count").cast("bigint").alias("count"))


def _null_key(table: str, df: DataFrame) -> DataFrame | None:
    cols = list(KEYS.get(table, ()))
    cols += [c for c, _, _ in REFERENCES.get(table, ()) if (table, c) not in NULLABLE_REFERENCES]
    cols = list(dict.fromkeys(cols))
    if not cols:
        return None
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])
    return _report(table, "null_key", df.agg(F.count(F.when(any_null, 1)).alias("count")))


def _duplicate_key(table: str, df: DataFrame) -> DataFrame | None:
    key = KEYS.get(table)
    if not key:
        return None
    present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in key])
    groups = df.filter(present).groupBy(*key).agg(F.count(F.lit(1)).alias("n"))
    return _report(table, "duplicate_key",
                   groups.agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).alias("count")))


def _duplicate_row(table: str, df: DataFrame) -> DataFrame:
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
    return _report(table, "duplicate_row",
                   groups.agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("count")))


def _dangling_ref(table: str, df: DataFrame, tables: dict[str, DataFrame]) -> DataFrame | None:
    refs = REFERENCES.get(table)
    if not refs:
        return None
    flagged = df
    dangling = []
    for i, (col, ref_table, ref_col) in enumerate(refs):
        ok = f"_ok{i}"
        target = tables[ref_table].select(F.col(ref_col).alias(f"_ref{i}")).distinct().withColumn(ok, F.lit(True))
        flagged = flagged.join(target, flagged[col] == target[f"_ref{i}"], "left")
        dangling.append(F.col(col).isNotNull() & F.col(ok).isNull())
    any_dangling = reduce(lambda a, b: a | b, dangling)
    return _report(table, "dangling_ref", flagged.agg(F.count(F.when(any_dangling, 1)).alias("count")))


def validate_catalogue(cat: Catalog) -> DataFrame:
    """table_name, check_name, count for every check that some row fails."""
    tables = cat.tables()
    parts = []
    for name, df in tables.items():
        for part in (_null_key(name, df), _duplicate_key(name, df), _duplicate_row(name, df),
                     _dangling_ref(name, df, tables)):
            if part is not None:
                parts.append(part)
    return reduce(lambda a, b: a.unionAll(b), parts).filter(F.col("count") > 0)


def release_drop_reasons(cat: Catalog) -> DataFrame:
    """Every release with the first reason it is not a Release node, or 'kept'."""
    credits = cat.artist_credit.select(F.col("id").alias("artist_credit"), "artist_count")
    status = cat.release_status.select(F.col("id").alias("status"), F.lit(True).alias("_status_ok"))
    language = cat.languages.select(F.col("id").alias("language"), F.lit(True).alias("_language_ok"))
    r = (
        cat.releases.select("id", "artist_credit", "status", "language")
        .join(credits, "artist_credit", "left")
        .join(status, "status", "left")
        .join(language, "language", "left")
    )
    reason = (
        F.when(F.col("artist_count") <= 1, "single_credit")
        .when(F.col("artist_count").isNull(), "unknown_credit")
        .when(F.col("status").isNull(), "null_status")
        .when(F.col("_status_ok").isNull(), "unknown_status")
        .when(F.col("language").isNull(), "null_language")
        .when(F.col("_language_ok").isNull(), "unknown_language")
        .otherwise("kept")
    )
    return r.select("id", reason.alias("reason"))


def release_drop_report(cat: Catalog) -> DataFrame:
    """Releases per reason they do (or do not) become Release nodes."""
    return release_drop_reasons(cat).groupBy("reason").agg(F.count(F.lit(1)).alias("releases"))


def credit_count_mismatch(cat: Catalog) -> DataFrame:
    """Credits whose stated name count disagrees with their credit-name rows.

    Also flags credits whose positions are not exactly 0..n-1 and credits
    naming one performer twice. Columns: id, artist_count, names,
    distinct_artists, repeated.
    """
    per = cat.artist_credit_name.groupBy(F.col("artist_credit").alias("id")).agg(
        F.count(F.lit(1)).alias("names"),
        F.count_distinct("artist").alias("distinct_artists"),
        F.count_distinct("position").alias("_positions"),
        F.min("position").alias("_min_pos"),
        F.max("position").alias("_max_pos"),
    )
    j = cat.artist_credit.select("id", "artist_count").join(per, "id", "left").select(
        "id", "artist_count",
        F.coalesce("names", F.lit(0)).cast("bigint").alias("names"),
        F.coalesce("distinct_artists", F.lit(0)).cast("bigint").alias("distinct_artists"),
        "_positions", "_min_pos", "_max_pos",
    )
    positions_ok = (F.col("names") == 0) | (
        (F.col("_positions") == F.col("names")) & (F.col("_min_pos") == 0)
        & (F.col("_max_pos") == F.col("names") - 1)
    )
    repeated = F.col("distinct_artists") < F.col("names")
    return j.filter((F.col("artist_count") != F.col("names")) | ~positions_ok | repeated).select(
        "id", "artist_count", "names", "distinct_artists", repeated.alias("repeated")
    )


# Reference SQL (DuckDB dialect).
RELEASE_DROP_REPORT_SQL = """SELECT CASE
    WHEN ac.artist_count <= 1 THEN 'single_credit'
    WHEN ac.id IS NULL THEN 'unknown_credit'
    WHEN r.status IS NULL THEN 'null_status'
    WHEN rs.id IS NULL THEN 'unknown_status'
    WHEN r.language IS NULL THEN 'null_language'
    WHEN l.id IS NULL THEN 'unknown_language'
    ELSE 'kept' END AS reason, count(*) AS releases
FROM releases r LEFT JOIN artist_credit ac ON ac.id = r.artist_credit
LEFT JOIN release_status rs ON rs.id = r.status LEFT JOIN languages l ON l.id = r.language
GROUP BY 1"""

CREDIT_COUNT_MISMATCH_SQL = """WITH per AS (
  SELECT artist_credit AS id, count(*) AS names, count(DISTINCT artist) AS distinct_artists,
         count(DISTINCT position) AS np, min(position) AS lo, max(position) AS hi
  FROM artist_credit_name GROUP BY artist_credit),
j AS (
  SELECT ac.id, ac.artist_count, coalesce(p.names, 0) AS names,
         coalesce(p.distinct_artists, 0) AS distinct_artists, p.np, p.lo, p.hi
  FROM artist_credit ac LEFT JOIN per p ON p.id = ac.id)
SELECT id, artist_count, names, distinct_artists, distinct_artists < names AS repeated FROM j
WHERE artist_count <> names OR distinct_artists < names
   OR NOT (names = 0 OR (np = names AND lo = 0 AND hi = names - 1))"""
