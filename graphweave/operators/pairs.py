"""Pairs of members that share a group, with how many groups they share.

Counting co-members (bands sharing a member, performers sharing a track)
means emitting every pair inside every group, and one group may hold a large
share of all rows. A plain self-join on the group key would send such a group
whole to one task, which then emits all of its pairs alone.

Here each group is cut into tiles. A group of ``n`` members is given
``s = ceil(n / tile_rows)`` chunks, and each member falls into one chunk by a
hash of its value. The join key is (group, left chunk, right chunk): a member
on the left side is copied once for every right chunk of its group, and a
member on the right side once for every left chunk. A pair (x, y) with
x < y therefore meets in exactly one tile, (chunk(x), chunk(y)), so every
pair is counted once and nothing is dropped, while no tile holds more than
about ``tile_rows`` members per side. Groups of up to ``tile_rows`` members
come out as one tile and are not copied.

The chunk counts come from a per-group size aggregate (partially aggregated,
one row per group) that is joined back to every membership.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Members per side of one tile.
TILE_ROWS = 5000


def group_chunks(memberships: DataFrame, tile_rows: int = TILE_ROWS) -> DataFrame:
    """(_g, _s): chunk count of each group. ``memberships`` holds distinct (_g, _m) rows."""
    return memberships.groupBy("_g").agg(
        F.ceil(F.count(F.lit(1)) / F.lit(tile_rows)).cast("int").alias("_s")
    )


def co_member_pairs(rows: DataFrame, group: str, member: str, a: str, b: str, count_name: str,
                    tile_rows: int = TILE_ROWS, weight: str | None = None) -> DataFrame:
    """(a, b, count_name): member pairs a < b with the number of distinct shared groups.

    ``rows`` holds (group, member) rows; repeats and NULLs in either column
    are dropped first, so each shared group counts once per pair. With
    ``weight``, a column that is the same for all rows of a group, a group
    counts as that much.
    """
    if tile_rows < 1:
        raise ValueError("tile_rows must be positive")
    d = (
        rows.select(F.col(group).alias("_g"), F.col(member).alias("_m"), *([F.col(weight).alias("_w")] if weight else []))
        .filter(F.col("_g").isNotNull() & F.col("_m").isNotNull())
        .distinct()
    )
    chunked = d.join(group_chunks(d, tile_rows), "_g")
    own_chunk = F.pmod(F.xxhash64("_m"), F.col("_s")).cast("int")
    every_chunk = F.explode(F.sequence(F.lit(0), F.col("_s") - 1))
    left = chunked.select(
        "_g", own_chunk.alias("_i"), every_chunk.alias("_j"), F.col("_m").alias(a), *(["_w"] if weight else [])
    )
    right = chunked.select(
        "_g", every_chunk.alias("_i"), own_chunk.alias("_j"), F.col("_m").alias(b)
    )
    pairs = left.join(right, ["_g", "_i", "_j"]).filter(F.col(a) < F.col(b))
    return pairs.groupBy(a, b).agg((F.sum("_w") if weight else F.count(F.lit(1))).alias(count_name))
