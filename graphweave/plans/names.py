"""Names of performers: every name one can be looked up by, and names found in performers' notes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphweave.functions.text import search_form
from graphweave.plans import music
from graphweave.sources.catalog import Catalog

#: A word: letters, marks and numbers of any script.
WORD = r"[\p{L}\p{M}\p{N}]+"
#: Longer names are looked up by so many words from their start.
HEAD_WORDS = 3


def performers(cat: Catalog) -> DataFrame:
    """id, iddb, name of the Artist and Band nodes."""
    nodes = music.slim_nodes(cat)
    return nodes["Artist"].unionAll(nodes["Band"]).select("id", "iddb", "name")


def name_index(cat: Catalog) -> DataFrame:
    """search_key, id, name, credits: each performer under every name that it bears or is credited by.

    ``credits`` counts the credits that use the name. Repeated names are dropped before their keys are
    made, so a performer with very many links costs little.
    """
    links = cat.l_artist_artist
    named = [cat.artist.select(F.col("id").alias("iddb"), "name"), cat.artist.select("id", "sort_name"),
             links.select("entity0", "entity0_credit"), links.select("entity1", "entity1_credit")]
    names = reduce(DataFrame.unionAll, named).withColumn("artist_credit", F.lit(None).cast("long")).unionAll(
        cat.artist_credit_name.select("artist", "name", "artist_credit")).distinct()
    keyed = names.select("iddb", search_form("name").alias("search_key"), "artist_credit")
    counted = keyed.groupBy("iddb", "search_key").agg(F.count_distinct("artist_credit").alias("credits"))
    return counted.join(performers(cat), "iddb").filter("search_key is not null").select("search_key", "id", "name", "credits")


def _words(text: str) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0))


def mentions(cat: Catalog) -> DataFrame:
    """id, mention, bearers, mentioned, notes: names of performers that stand in another's notes.

    Each note is read once, however many performers it belongs to. Its runs of up to ``HEAD_WORDS`` words
    are matched with how the names begin, and only names that may stand in it are then sought as a whole.
    ``mentioned`` is the bearer where a name has only one.
    """
    named = performers(cat).select("id", "iddb", F.array_join(_words("name"), " ").alias("own"))
    bearer = F.when(F.count(F.lit(1)) == 1, F.min("id")).alias("mentioned")
    names = named.filter("own <> ''").groupBy(F.col("own").alias("mention")).agg(F.count(F.lit(1)).alias("bearers"), bearer)
    notes = cat.annotation.select(F.col("id").alias("annotation"), _words("text").alias("words")).filter(F.size("words") > 0)
    runs = notes.withColumn("n", F.explode(F.sequence(F.lit(1), F.least(F.size("words"), F.lit(HEAD_WORDS)))))
    run = F.transform(F.sequence(F.lit(1), F.size("words") - F.col("n") + 1),
                      lambda i: F.array_join(F.slice("words", i, F.col("n")), " "))
    heads = runs.select("annotation", F.explode(F.array_distinct(run)).alias("head"))
    # Notes are small as stored but not as runs of words: without the hints these might be sent to every task.
    by_head = names.withColumn("head", F.substring_index("mention", " ", HEAD_WORDS)).hint("merge")
    likely = heads.join(by_head, "head").select("annotation", "mention", "bearers", "mentioned").distinct()
    texts = notes.select("annotation", F.concat(F.lit(" "), F.array_join("words", " "), F.lit(" ")).alias("text"))
    stands = F.col("text").contains(F.concat(F.lit(" "), F.col("mention"), F.lit(" ")))
    found = likely.join(texts.hint("merge"), "annotation").filter(stands).drop("text")
    owners = cat.artist_annotation.select(F.col("artist").alias("iddb"), "annotation").distinct().join(named, "iddb")
    return (found.join(owners, "annotation").filter("mention <> own").groupBy("id", "mention")
            .agg(F.max("bearers").alias("bearers"), F.max("mentioned").alias("mentioned"), F.count(F.lit(1)).alias("notes")))
