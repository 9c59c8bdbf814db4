"""Links between performers: ``entity0`` is the member, ``entity1`` the group.

``member_links`` keeps every link whose two ends are known performers, with
both ends described; repeated input rows stay repeated. The other functions
check link quality: exact repeats and links naming unknown performers.

Repeated rows are found without ranking rows inside a group of copies. A
group of copies may hold a large share of all rows, and a window over it
would sort that whole group in one task. Instead every row gets a stable row
id, each group's smallest id is found by a partially aggregated ``min``, and
the rows meet that minimum in an equi-join that adaptive execution splits
when one key is hot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LINK_COLUMNS = ["entity0", "entity1", "entity0_credit", "entity1_credit", "last_updated"]


def member_links(artist: DataFrame, l_artist_artist: DataFrame) -> DataFrame:
    """Every link between two known performers, both ends described."""
    member = artist.select(
        F.col("id").alias("member_id"), F.col("name").alias("member_name"),
        F.col("type").alias("member_type"), F.col("begin_date_year").alias("member_begin_year"),
    )
    group = artist.select(
        F.col("id").alias("group_id"), F.col("name").alias("group_name"),
        F.col("type").alias("group_type"), F.col("begin_date_year").alias("group_begin_year"),
    )
    links = l_artist_artist.select(
        F.col("entity0").alias("member_id"), F.col("entity1").alias("group_id"),
        "entity0_credit", "entity1_credit",
    )
    return links.join(member, "member_id").join(group, "group_id").select(
        "member_id", "member_name", "member_type", "group_id", "group_name", "group_type",
        "member_begin_year", "group_begin_year", "entity0_credit", "entity1_credit",
    )


def _first_copy_flags(df: DataFrame, columns: list[str]) -> DataFrame:
    """Adds ``is_repeat``: true on every copy of a row but the first.

    Rows are compared on ``columns`` with NULLs equal. "First" is the copy
    with the smallest stable row id, which is fixed by the input files.
    """
    keyed = df.withColumn("_row", F.monotonically_increasing_id())
    firsts = keyed.groupBy(*[F.col(c).alias(f"_k_{c}") for c in columns]).agg(
        F.min("_row").alias("_first")
    )
    cond = None
    for c in columns:
        term = F.col(c).eqNullSafe(F.col(f"_k_{c}"))
        cond = term if cond is None else cond & term
    joined = keyed.join(firsts, cond)
    return joined.select(*df.columns, (F.col("_row") != F.col("_first")).alias("is_repeat"))


def duplicate_link_report(l_artist_artist: DataFrame) -> DataFrame:
    """Links stored more than once: their five columns and ``copies``."""
    return (
        l_artist_artist.groupBy(*LINK_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") >= 2)
    )


def classify_links(l_artist_artist: DataFrame, artist: DataFrame) -> DataFrame:
    """Every link with ``reason``: NULL when usable, else why it is quarantined.

    Reasons, first match wins: 'unknown_member', 'unknown_group', and
    'duplicate' for each exact repeat beyond the first copy.
    """
    known = artist.select(F.col("id").alias("_known"), F.lit(True).alias("_ok"))
    links = _first_copy_flags(l_artist_artist.select(*LINK_COLUMNS), LINK_COLUMNS)
    m = known.select(F.col("_known").alias("_m"), F.col("_ok").alias("_m_ok"))
    g = known.select(F.col("_known").alias("_g"), F.col("_ok").alias("_g_ok"))
    flagged = (
        links.join(m, links["entity0"] == m["_m"], "left")
        .join(g, links["entity1"] == g["_g"], "left")
    )
    reason = (
        F.when(F.col("_m_ok").isNull(), F.lit("unknown_member"))
        .when(F.col("_g_ok").isNull(), F.lit("unknown_group"))
        .when(F.col("is_repeat"), F.lit("duplicate"))
    )
    return flagged.select(*LINK_COLUMNS, reason.alias("reason"))


# Reference SQL (DuckDB dialect).
MEMBER_LINKS_CTE = """member_links AS (
  SELECT l.entity0 AS member_id, m.name AS member_name, m.type AS member_type,
         l.entity1 AS group_id, g.name AS group_name, g.type AS group_type,
         m.begin_date_year AS member_begin_year, g.begin_date_year AS group_begin_year,
         l.entity0_credit, l.entity1_credit
  FROM l_artist_artist l JOIN artist m ON m.id = l.entity0 JOIN artist g ON g.id = l.entity1)"""

MEMBER_LINKS_SQL = f"WITH {MEMBER_LINKS_CTE} SELECT * FROM member_links"

DUPLICATE_LINK_REPORT_SQL = """SELECT entity0, entity1, entity0_credit, entity1_credit, last_updated,
       count(*) AS copies
FROM l_artist_artist GROUP BY ALL HAVING count(*) >= 2"""

QUARANTINE_BAD_LINKS_SQL = """WITH numbered AS (
  SELECT l.*, row_number() OVER (PARTITION BY entity0, entity1, entity0_credit, entity1_credit,
                                               last_updated) AS copy_no
  FROM l_artist_artist l),
tagged AS (
  SELECT n.entity0, n.entity1, n.entity0_credit, n.entity1_credit, n.last_updated,
         CASE WHEN n.entity0 NOT IN (SELECT id FROM artist) THEN 'unknown_member'
              WHEN n.entity1 NOT IN (SELECT id FROM artist) THEN 'unknown_group'
              WHEN copy_no > 1 THEN 'duplicate' END AS reason
  FROM numbered n)
SELECT * FROM tagged WHERE reason IS NOT NULL"""
