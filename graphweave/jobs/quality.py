"""Jobs that check the catalogue: promise violations, bad links, dropped releases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphweave.jobs.common import catalog as _cat
from graphweave.operators import links as link_ops
from graphweave.operators import quality
from graphweave.session import work_dir


def validate_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """Violations of the catalogue's promises per table and check, stored as a report."""
    report = quality.validate_catalogue(_cat(spark, folder))
    target = work_dir(spark, "validate_catalogue")
    report.write.parquet(target)
    return spark.read.parquet(target)


def release_drop_report(spark: SparkSession, folder: str) -> DataFrame:
    """Releases per reason they do not become Release nodes."""
    return quality.release_drop_report(_cat(spark, folder))


def credit_count_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Credits whose stated number of names disagrees with their name rows."""
    return quality.credit_count_mismatch(_cat(spark, folder))


def duplicate_link_report(spark: SparkSession, folder: str) -> DataFrame:
    """Performer links stored more than once."""
    return link_ops.duplicate_link_report(_cat(spark, folder).l_artist_artist)


def quarantine_links(spark: SparkSession, links: DataFrame, artist: DataFrame,
                     target: str) -> DataFrame:
    """Write usable links to ``<target>/clean`` and the rest to ``<target>/quarantine``.

    Returns the stored quarantine. The classification is stored once and both
    outputs are read from it, so they always partition the input exactly.
    """
    classified = link_ops.classify_links(links, artist)
    classified.write.parquet(f"{target}/classified")
    stored = spark.read.parquet(f"{target}/classified")
    stored.filter(F.col("reason").isNull()).drop("reason").write.parquet(f"{target}/clean")
    stored.filter(F.col("reason").isNotNull()).write.parquet(f"{target}/quarantine")
    return spark.read.parquet(f"{target}/quarantine")


def quarantine_bad_links(spark: SparkSession, folder: str) -> DataFrame:
    """Split links into a clean table and a quarantine with reasons."""
    cat = _cat(spark, folder)
    return quarantine_links(spark, cat.l_artist_artist, cat.artist,
                            work_dir(spark, "quarantine_bad_links"))


# Reference SQL (DuckDB dialect).
VALIDATE_CATALOGUE_SQL = """WITH checks AS (
  SELECT 'artist' AS t, 'null_key' AS c, count(*) FILTER (WHERE id IS NULL) AS n FROM artist
  UNION ALL SELECT 'artist', 'duplicate_key', coalesce(sum(k), 0) FROM
    (SELECT count(*) AS k FROM artist WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
  UNION ALL SELECT 'artist', 'duplicate_row', coalesce(sum(k - 1), 0) FROM
    (SELECT *, count(*) AS k FROM artist GROUP BY ALL)
  UNION ALL SELECT 'l_artist_artist', 'null_key',
    count(*) FILTER (WHERE entity0 IS NULL OR entity1 IS NULL) FROM l_artist_artist
  UNION ALL SELECT 'l_artist_artist', 'duplicate_row', coalesce(sum(k - 1), 0) FROM
    (SELECT *, count(*) AS k FROM l_artist_artist GROUP BY ALL)
  UNION ALL SELECT 'l_artist_artist', 'dangling_ref', count(*) FROM l_artist_artist l
    WHERE (l.entity0 IS NOT NULL AND l.entity0 NOT IN (SELECT id FROM artist WHERE id IS NOT NULL))
       OR (l.entity1 IS NOT NULL AND l.entity1 NOT IN (SELECT id FROM artist WHERE id IS NOT NULL))
  UNION ALL SELECT 'tag', 'null_key', count(*) FILTER (WHERE id IS NULL) FROM tag
  UNION ALL SELECT 'tag', 'duplicate_key', coalesce(sum(k), 0) FROM
    (SELECT count(*) AS k FROM tag WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
  UNION ALL SELECT 'tag', 'duplicate_row', coalesce(sum(k - 1), 0) FROM (SELECT *, count(*) AS k FROM tag GROUP BY ALL)
  UNION ALL SELECT 'artist_tag', 'null_key', count(*) FILTER (WHERE artist IS NULL OR tag IS NULL) FROM artist_tag
  UNION ALL SELECT 'artist_tag', 'duplicate_key', coalesce(sum(k), 0) FROM
    (SELECT count(*) AS k FROM artist_tag WHERE artist IS NOT NULL AND tag IS NOT NULL
     GROUP BY artist, tag HAVING count(*) > 1)
  UNION ALL SELECT 'artist_tag', 'duplicate_row', coalesce(sum(k - 1), 0) FROM
    (SELECT *, count(*) AS k FROM artist_tag GROUP BY ALL)
  UNION ALL SELECT 'artist_tag', 'dangling_ref', count(*) FROM artist_tag x
    WHERE (x.artist IS NOT NULL AND x.artist NOT IN (SELECT id FROM artist WHERE id IS NOT NULL))
       OR (x.tag IS NOT NULL AND x.tag NOT IN (SELECT id FROM tag WHERE id IS NOT NULL))
  UNION ALL SELECT 'annotation', 'null_key', count(*) FILTER (WHERE id IS NULL) FROM annotation
  UNION ALL SELECT 'annotation', 'duplicate_key', coalesce(sum(k), 0) FROM
    (SELECT count(*) AS k FROM annotation WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
  UNION ALL SELECT 'annotation', 'duplicate_row', coalesce(sum(k - 1), 0) FROM
    (SELECT *, count(*) AS k FROM annotation GROUP BY ALL)
  UNION ALL SELECT 'artist_annotation', 'null_key',
    count(*) FILTER (WHERE artist IS NULL OR annotation IS NULL) FROM artist_annotation
  UNION ALL SELECT 'artist_annotation', 'duplicate_key', coalesce(sum(k), 0) FROM
    (SELECT count(*) AS k FROM artist_annotation WHERE artist IS NOT NULL AND annotation IS NOT NULL
     GROUP BY artist, annotation HAVING count(*) > 1)
  UNION ALL SELECT 'artist_annotation', 'duplicate_row', coalesce(sum(k - 1), 0) FROM
    (SELECT *, count(*) AS k FROM artist_annotation GROUP BY ALL)
  UNION ALL SELECT 'artist_annotation', 'dangling_ref', count(*) FROM artist_annotation x
    WHERE (x.artist IS NOT NULL AND x.artist NOT IN (SELECT id FROM artist WHERE id IS NOT NULL))
       OR (x.annotation IS NOT NULL AND x.annotation NOT IN (SELECT id FROM annotation WHERE id IS NOT NULL))
  UNION ALL SELECT 'artist_credit', 'null_key', count(*) FILTER (WHERE id IS NULL) FROM artist_credit
  UNION ALL SELECT 'artist_credit', 'duplicate_key', coalesce(sum(k), 0) FROM
    (SELECT count(*) AS k FROM artist_credit WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
  UNION ALL SELECT 'artist_credit', 'duplicate_row', coalesce(sum(k - 1), 0) FROM
    (SELECT *, count(*) AS k FROM artist_credit GROUP BY ALL)
  UNION ALL SELECT 'artist_credit_name', 'null_key',
    count(*) FILTER (WHERE artist_credit IS NULL OR position IS NULL OR artist IS NULL) FROM artist_credit_name
  UNION ALL SELECT 'artist_credit_name', 'duplicate_key', coalesce(sum(k), 0) FROM
    (SELECT count(*) AS k FROM artist_credit_name WHERE artist_credit IS NOT NULL AND position IS NOT NULL
     GROUP BY artist_credit, position HAVING count(*) > 1)
  UNION ALL SELECT 'artist_credit_name', 'duplicate_row', coalesce(sum(k - 1), 0) FROM
    (SELECT *, count(*) AS k FROM artist_credit_name GROUP BY ALL)
  UNION ALL SELECT 'artist_credit_name', 'dangling_ref', count(*) FROM artist_credit_name x
    WHERE (x.artist_credit IS NOT NULL AND x.artist_credit NOT IN (SELECT id FROM artist_credit WHERE id IS NOT NULL))
       OR (x.artist IS NOT NULL AND x.artist NOT IN (SELECT id FROM artist WHERE id IS NOT NULL))
  UNION ALL SELECT 'releases', 'null_key', count(*) FILTER (WHERE id IS NULL OR artist_credit IS NULL) FROM releases
  UNION ALL SELECT 'releases', 'duplicate_key', coalesce(sum(k), 0) FROM
    (SELECT count(*) AS k FROM releases WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
  UNION ALL SELECT 'releases', 'duplicate_row', coalesce(sum(k - 1), 0) FROM
    (SELECT *, count(*) AS k FROM releases GROUP BY ALL)
  UNION ALL SELECT 'releases', 'dangling_ref', count(*) FROM releases x
    WHERE (x.artist_credit IS NOT NULL AND x.artist_credit NOT IN (SELECT id FROM artist_credit WHERE id IS NOT NULL))
       OR (x.status IS NOT NULL AND x.status NOT IN (SELECT id FROM release_status WHERE id IS NOT NULL))
       OR (x.language IS NOT NULL AND x.language NOT IN (SELECT id FROM languages WHERE id IS NOT NULL))
  UNION ALL SELECT 'release_status', 'null_key', count(*) FILTER (WHERE id IS NULL) FROM release_status
  UNION ALL SELECT 'release_status', 'duplicate_key', coalesce(sum(k), 0) FROM
    (SELECT count(*) AS k FROM release_status WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
  UNION ALL SELECT 'release_status', 'duplicate_row', coalesce(sum(k - 1), 0) FROM
    (SELECT *, count(*) AS k FROM release_status GROUP BY ALL)
  UNION ALL SELECT 'languages', 'null_key', count(*) FILTER (WHERE id IS NULL) FROM languages
  UNION ALL SELECT 'languages', 'duplicate_key', coalesce(sum(k), 0) FROM
    (SELECT count(*) AS k FROM languages WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
  UNION ALL SELECT 'languages', 'duplicate_row', coalesce(sum(k - 1), 0) FROM
    (SELECT *, count(*) AS k FROM languages GROUP BY ALL))
SELECT t AS table_name, c AS check_name, CAST(n AS BIGINT) AS count FROM checks WHERE n > 0"""
