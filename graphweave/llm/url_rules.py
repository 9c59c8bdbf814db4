"""Allow and block lists for URLs, held in cascades of Bloom filters.

A cascade answers exactly for every key of a known universe, here all keys that the table's own
URLs can match. Its first filter holds the listed keys; the second holds the universe's keys that
the first takes in wrongly; the third the listed keys that the second takes in wrongly, and so on
until none is left. Looking a URL up needs no join, only the filters, whose size is checked.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from graphweave.llm.key_filters import MAX_BYTES, KeyFilter, build_filter, taken_by
from graphweave.session import work_dir

#: Bits and hashes for each key of the first filter (about 1 wrong in 50) and of later ones (1 in 2.5).
BITS_PER_KEY = ((8, 5), (2, 1))


def contains(levels: list[KeyFilter], keys: np.ndarray) -> np.ndarray:
    """Whether each key of the universe is listed."""
    inside = np.zeros(len(keys), dtype=bool)
    todo = np.arange(len(keys))
    for i, level in enumerate(levels):
        todo = todo[level.has(keys[todo])]
        inside[todo] = i % 2 == 0  # what an odd level takes in is not listed, unless the next one says so
    return inside


def build_cascade(listed: DataFrame, universe: DataFrame) -> list[KeyFilter]:
    """Filters that tell ``listed`` keys from all others of ``universe``; both have a long ``key``.

    The universe is read once; only the keys that a filter takes in wrongly are kept.
    """
    spark = listed.sparkSession
    levels: list[KeyFilter] = []
    inside, outside = listed.select("key").distinct(), universe.select("key")
    n = inside.count()
    while n:
        # With one seed for all, two keys could take each other in at every level, without end.
        level = build_filter(inside, n, *BITS_PER_KEY[min(len(levels), 1)], seed=len(levels))
        if level is None:
            raise ValueError(f"{n} listed keys do not fit a filter of {MAX_BYTES} bytes")
        levels.append(level)
        folder = work_dir(spark, "filter-cascade")
        wrong = outside.filter(taken_by(spark, level)("key"))
        if len(levels) == 1:
            wrong = wrong.distinct().join(inside, "key", "left_anti")
        wrong.write.parquet(folder)
        inside, outside = spark.read.schema("key long").parquet(folder), inside
        n = inside.count()
    return levels


def split_url(df: DataFrame, url: str = "url") -> DataFrame:
    """``df`` with ``host`` (A-Z lower-cased) and ``path``; both empty for null and without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda i: F.coalesce(F.regexp_extract(url, pattern, i), F.lit(""))
    return df.withColumns({
        "host": F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), "path": part(2)})


def _matching_rules(hosts: int, folders: int) -> Column:
    """All rules that could fit ``host`` and ``path``, longest first, as structs ``(size, key, rule)``.

    Written without lambda functions: Spark does not run a Python function on a column made by one
    when a filter stands on the result.
    """
    deepest = F.length("path") - F.length(F.replace("path", F.lit("/")))
    texts = [F.concat(F.substring_index("host", ".", -h), F.call_function("substring_index", F.col("path"), F.lit("/"), F.least(F.lit(p), deepest)), F.lit("/"))
             for h in range(1, hosts + 1) for p in range(1, folders + 1)]
    return F.sort_array(F.array_distinct(F.array(*(
        F.struct((-F.length(t)).alias("size"), F.xxhash64(t).alias("key"), t.alias("rule")) for t in texts))))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``pages`` with ``host, path, rule, verdict`` for each ``url``.

    ``rules`` has ``rule`` (a host and a path that ends in ``/``, such as ``example.org/en/``) and
    ``verdict``, ``allow`` or ``block``. A rule fits its host, all subdomains of it, and paths that
    start with its path; the longest that fits decides. Where none fits, ``rule`` is null and the
    verdict is ``default``, so also for null and malformed URLs.
    """
    spark = pages.sparkSession
    shape = rules.agg(F.max(F.size(F.split(F.substring_index("rule", "/", 1), "[.]"))).alias("hosts"),
                      F.max(F.size(F.split("rule", "/")) - 1).alias("folders"),
                      F.count_if(~F.col("rule").rlike("^[^/]+/(.*/)?$")).alias("bad")).first()
    if shape["bad"]:
        raise ValueError("a rule must be a host and a path that ends in '/'")
    split = split_url(pages)
    if shape["hosts"] is None:
        return split.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})
    # Deeper parts of a URL than any rule has cannot match, so each row has a few keys only.
    fits = F.when(F.col("path").startswith("/") & (F.col("host") != ""), _matching_rules(shape["hosts"], shape["folders"]))
    keyed = split.withColumn("_rules", fits)
    universe = keyed.select(F.explode("_rules.key").alias("key"))
    listed = rules.select(F.xxhash64("rule").alias("key"), "verdict")
    cascades = [build_cascade(listed.filter(F.col("verdict") == v), universe) for v in ("allow", "block")]
    shared = spark.sparkContext.broadcast(cascades)

    @F.pandas_udf(IntegerType())
    def first_listed(keys: pd.Series) -> pd.Series:
        """Place of the first listed key, counted from 1, negative if it blocks; 0 if there is none."""
        sizes = np.array([0 if k is None else len(k) for k in keys])
        flat = np.concatenate([k for k in keys if k is not None] or [np.zeros(0, np.int64)]).astype(np.int64)
        sign = contains(shared.value[0], flat).astype(np.int64) - contains(shared.value[1], flat)
        row = np.repeat(np.arange(len(sizes)), sizes)
        place = np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + 1
        out, hit = np.zeros(len(sizes), dtype=np.int32), np.flatnonzero(sign)[::-1]
        out[row[hit]] = place[hit] * sign[hit]  # the first of a row is written last
        return pd.Series(out)

    found = F.col("_place")
    return keyed.withColumn("_place", first_listed("_rules.key")).withColumns({
        "rule": F.when(found != 0, F.element_at("_rules", F.abs(found))["rule"]),
        "verdict": F.when(found < 0, F.lit("block")).when(found > 0, F.lit("allow")).otherwise(F.lit(default)),
    }).drop("_rules", "_place")
