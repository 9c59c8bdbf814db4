"""Style tags: which popular tag describes each performer.

A tag is *popular* when its global use count (``tag.ref_count``) is above a
threshold. A performer's style is its most-voted popular tag. Ties on votes go
to the more popular tag, and remaining ties to the lowest tag id, so every
performer gets at most one style.

``top_tag_compat`` reproduces the older single-tag view, which was written as
two joins to aggregates instead of a ranking. It can return several rows per
performer (full ties), repeat a row (two vote counts with the same best
popularity), or keep a lower-voted tag. Node builders use it only in their
``compat`` mode.

Scale: ``tag`` is a small fixed lookup table, so its join is planned as a
broadcast by Spark's size check; the per-performer choice is one hash
aggregate with map-side partial aggregation, so a performer with very many
votes does not land whole in one task before being reduced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphweave.functions.text import collapse_text_form

POPULAR_ABOVE = 10000


def popular_tags(
    artist: DataFrame, artist_tag: DataFrame, tag: DataFrame, above: int = POPULAR_ABOVE
) -> DataFrame:
    """Votes for tags used more than ``above`` times, with performer and tag names.

    Columns: artist_id, artist_name, tag_id, tag_name, count, ref_count.
    Votes naming an unknown performer or tag are dropped. Unordered; see
    ``order_popular_tags`` for the listing order.
    """
    tags = tag.filter(F.col("ref_count") > above).select(
        F.col("id").alias("tag_id"), F.col("name").alias("tag_name"), "ref_count"
    )
    votes = artist_tag.select(
        F.col("artist").alias("artist_id"), F.col("tag").alias("tag_id"), "count"
    )
    performers = artist.select(F.col("id").alias("artist_id"), F.col("name").alias("artist_name"))
    return (
        votes.join(tags, "tag_id")
        .join(performers, "artist_id")
        .select("artist_id", "artist_name", "tag_id", "tag_name", "count", "ref_count")
    )


def order_popular_tags(tags: DataFrame) -> DataFrame:
    """Listing order: performer, then votes descending with NULL first, then tag."""
    return tags.orderBy(
        F.col("artist_id").asc(), F.col("count").desc_nulls_first(), F.col("tag_id").asc()
    )


def max_tag_votes(tags: DataFrame) -> DataFrame:
    """Highest vote count per performer (NULL when all its counts are NULL)."""
    return tags.groupBy("artist_id").agg(F.max("count").alias("max_count"))


def max_tag_popularity(tags: DataFrame) -> DataFrame:
    """Highest ``ref_count`` per (performer, vote count); the vote count is dropped."""
    return (
        tags.groupBy("artist_id", "count")
        .agg(F.max("ref_count").alias("max_ref_count"))
        .select("artist_id", "max_ref_count")
    )


def top_tag(tags: DataFrame) -> DataFrame:
    """Each performer's single style tag: votes, then popularity, then lowest tag id.

    Columns: artist_id, artist_name, tag_id, tag_name. Performers whose
    popular votes are all NULL get no row.
    """
    best = (
        tags.filter(F.col("count").isNotNull())
        .groupBy("artist_id")
        .agg(
            F.min(
                F.struct(
                    (-F.col("count")).alias("neg_count"),
                    (-F.col("ref_count")).alias("neg_ref_count"),
                    F.col("tag_id"),
                    F.col("tag_name"),
                    F.col("artist_name"),
                )
            ).alias("best")
        )
    )
    return best.select(
        "artist_id",
        F.col("best.artist_name").alias("artist_name"),
        F.col("best.tag_id").alias("tag_id"),
        F.col("best.tag_name").alias("tag_name"),
    )


def top_tag_compat(tags: DataFrame) -> DataFrame:
    """The older single-tag view, row for row: ties, repeats and leaks included."""
    votes = max_tag_votes(tags).select(
        F.col("artist_id").alias("v_artist"), F.col("max_count").alias("count")
    )
    popularity = max_tag_popularity(tags).select(
        F.col("artist_id").alias("p_artist"), F.col("max_ref_count").alias("ref_count")
    )
    kept = tags.join(
        votes, (F.col("artist_id") == F.col("v_artist")) & (tags["count"] == votes["count"])
    ).select("artist_id", "artist_name", "tag_id", "tag_name", tags["ref_count"])
    return kept.join(
        popularity,
        (F.col("artist_id") == F.col("p_artist")) & (kept["ref_count"] == popularity["ref_count"]),
    ).select("artist_id", "artist_name", "tag_id", "tag_name")


def tied_top_tags(tags: DataFrame) -> DataFrame:
    """Performers whose best (votes, popularity) is shared by two or more tags.

    These are the performers for which the older view returns several rows.
    Columns: artist_id, count, ref_count, tags, tag_ids (ascending).
    """
    voted = tags.filter(F.col("count").isNotNull())
    best = voted.groupBy("artist_id").agg(
        F.max(F.struct("count", "ref_count")).alias("best")
    )
    at_best = voted.join(best, "artist_id").filter(
        (F.col("count") == F.col("best.count")) & (F.col("ref_count") == F.col("best.ref_count"))
    )
    return (
        at_best.groupBy("artist_id", "count", "ref_count")
        .agg(F.count(F.lit(1)).alias("tags"), F.array_sort(F.collect_list("tag_id")).alias("tag_ids"))
        .filter(F.col("tags") >= 2)
    )


def style_tag_variants(tag: DataFrame) -> DataFrame:
    """Tag names that share a normal form (NFKC, lower case, spacing collapsed).

    Shows how free-text tags split one style into several. Columns: form,
    tags, names (as stored, ascending). Only forms held by two or more tags.
    """
    return (
        tag.select(collapse_text_form("name").alias("form"), "name")
        .groupBy("form")
        .agg(F.count(F.lit(1)).alias("tags"), F.array_sort(F.collect_list("name")).alias("names"))
        .filter(F.col("tags") >= 2)
    )


# Reference SQL (DuckDB dialect) for the tag views, over the catalogue tables.
POPULAR_TAGS_CTE = """popular_tags AS (
  SELECT a.id AS artist_id, a.name AS artist_name, t.id AS tag_id, t.name AS tag_name,
         v.count AS count, t.ref_count AS ref_count
  FROM artist_tag v JOIN tag t ON t.id = v.tag JOIN artist a ON a.id = v.artist
  WHERE t.ref_count > 10000)"""

TOP_TAG_CTE = """top_tag AS (
  SELECT artist_id, artist_name, tag_id, tag_name FROM (
    SELECT *, row_number() OVER (PARTITION BY artist_id
                                 ORDER BY count DESC, ref_count DESC, tag_id) AS rn
    FROM popular_tags WHERE count IS NOT NULL) ranked
  WHERE rn = 1)"""

TOP_TAG_COMPAT_CTE = """top_tag_compat AS (
  SELECT p.artist_id, p.artist_name, p.tag_id, p.tag_name
  FROM popular_tags p
  JOIN (SELECT artist_id, max(count) AS max_count FROM popular_tags GROUP BY artist_id) v
    ON v.artist_id = p.artist_id AND v.max_count = p.count
  JOIN (SELECT artist_id, max(ref_count) AS max_ref_count
        FROM popular_tags GROUP BY artist_id, count) m
    ON m.artist_id = p.artist_id AND m.max_ref_count = p.ref_count)"""

POPULAR_TAGS_SQL = f"""WITH {POPULAR_TAGS_CTE}
SELECT * FROM popular_tags ORDER BY artist_id, count DESC NULLS FIRST, tag_id"""

MAX_TAG_VOTES_SQL = f"""WITH {POPULAR_TAGS_CTE}
SELECT artist_id, max(count) AS max_count FROM popular_tags GROUP BY artist_id"""

MAX_TAG_POPULARITY_SQL = f"""WITH {POPULAR_TAGS_CTE}
SELECT artist_id, max(ref_count) AS max_ref_count FROM popular_tags GROUP BY artist_id, count"""

TOP_TAG_SQL = f"""WITH {POPULAR_TAGS_CTE}, {TOP_TAG_CTE}
SELECT * FROM top_tag"""

TOP_TAG_COMPAT_SQL = f"""WITH {POPULAR_TAGS_CTE}, {TOP_TAG_COMPAT_CTE}
SELECT * FROM top_tag_compat"""

TIED_TOP_TAGS_SQL = f"""WITH {POPULAR_TAGS_CTE},
voted AS (SELECT * FROM popular_tags WHERE count IS NOT NULL),
best AS (SELECT artist_id, max(count) AS bc FROM voted GROUP BY artist_id),
best2 AS (SELECT v.artist_id, v.count, max(v.ref_count) AS br
          FROM voted v JOIN best b ON b.artist_id = v.artist_id AND b.bc = v.count
          GROUP BY v.artist_id, v.count)
SELECT v.artist_id, v.count, v.ref_count, count(*) AS tags, list_sort(list(v.tag_id)) AS tag_ids
FROM voted v JOIN best2 b ON b.artist_id = v.artist_id AND b.count = v.count AND b.br = v.ref_count
GROUP BY v.artist_id, v.count, v.ref_count HAVING count(*) >= 2"""
