"""Removal of lines that many documents share, such as menus, notices and license headers.

The keys of all lines met so far are kept in sorted runs: tables bucketed and sorted by the key's
hash, each with how many documents hold a key and the largest id among them. Documents come in
batches. A batch is merged with the runs bucket by bucket, which moves only the batch; keys about
which it says nothing new are left out, and the others become a run of their own. When a level has
``FANOUT`` runs, they are merged into one run of the next level, so that few runs are ever open.

Everything here is DataFrame operations. A line's key is the line without white space at both ends
(characters 0x20 and 0x09 to 0x0D) and with A-Z lower-cased, known by 128 bits of hash.
"""

from __future__ import annotations

import string
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from graphweave.session import work_dir

#: A line goes if its key has at least so many characters and is in at least so many documents.
MIN_CHARS = 40
MIN_DOCS = 5
#: Batches that a whole table is taken in, and runs of one level that are merged.
BATCHES = 8
FANOUT = 4
#: A key with at least this fraction of all repeats (one in so many) is joined without moving its lines.
LARGE_SHARE = 2000
KEY = ["h1", "h2"]
_RUN = "h1 long, h2 long, docs long, last long"
_WHITE = " \t\n\x0b\f\r"


def _text() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def line_keys(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """``doc_id, text_hash, pos, h1, h2`` of every line whose key has at least ``min_chars`` characters."""
    lines = docs.select(F.col("doc_id").cast("long").alias("doc_id"), _text().alias("body")).select(
        "doc_id", F.xxhash64("body").alias("text_hash"), F.posexplode(F.split("body", "\n")).alias("pos", "line"))
    keys = lines.withColumn("line", F.btrim("line", F.lit(_WHITE))).filter(F.length("line") >= min_chars)
    # lower() would also change letters beyond A-Z; without any, it does the same and is faster.
    lowered = F.when(F.length("line") == F.octet_length("line"), F.lower("line")).otherwise(
        F.translate("line", string.ascii_uppercase, string.ascii_lowercase))
    return keys.withColumn("line", lowered).select(
        "doc_id", "text_hash", "pos", F.xxhash64("line").alias("h1"), F.xxhash64(F.lit(1), "line").alias("h2"))


class LineRuns:
    """Which lines are in how many documents, kept as levelled sorted runs under ``folder``.

    As a context manager it drops its table definitions at the end.
    """

    def __init__(self, spark: SparkSession, folder: str, min_docs: int = MIN_DOCS, fanout: int = FANOUT):
        self.spark, self.folder, self.min_docs, self.fanout = spark, folder, min_docs, fanout
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[str]] = []
        self.tables: list[str] = []

    def __enter__(self) -> LineRuns:
        return self

    def __exit__(self, *_) -> None:
        for table in self.tables:
            self.spark.sql(f"DROP TABLE {table}")

    def runs(self) -> list[DataFrame]:
        return [self.spark.table(name) for level in self.levels for name in level]

    def _store(self, keys: DataFrame, level: int) -> None:
        name = f"graphweave_lines_{uuid.uuid4().hex}"
        # ``keys`` comes grouped by key, so that a bucket's rows are in one task and make one file.
        keys.write.bucketBy(self.buckets, *KEY).sortBy(*KEY).option("path", f"{self.folder}/{name}").saveAsTable(name)
        self.tables.append(name)
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(name)
        if len(self.levels[level]) == self.fanout:
            full, self.levels[level] = self._merged(self.levels[level]), []
            self._store(full, level + 1)

    def _merged(self, names: list[str]) -> DataFrame:
        """One row for each key of some runs: documents in total, and the largest id."""
        # Read as plain files: Spark 4.1 groups a union of bucketed tables without bringing equal keys together.
        files = [self.spark.read.schema(_RUN).parquet(f"{self.folder}/{name}") for name in names]
        return reduce(DataFrame.unionAll, files).groupBy(*KEY).agg(F.sum("docs").alias("docs"), F.max("last").alias("last"))

    def add(self, lines: DataFrame) -> None:
        """Take in the lines of documents that were in no earlier batch."""
        own = (lines.select(*KEY, "doc_id", "text_hash").distinct().groupBy(*KEY)
               .agg(F.count(F.lit(1)).alias("docs"), F.max("doc_id").alias("last")))
        for run in self.runs():
            # A key known to repeat, and from a later document, stays as it is.
            known = run.filter(F.col("docs") >= self.min_docs).select(*(F.col(k).alias(f"run_{k}") for k in (*KEY, "last")))
            own = own.join(known, (own["h1"] == known["run_h1"]) & (own["h2"] == known["run_h2"])
                           & F.coalesce(own["last"] <= known["run_last"], own["last"].isNull()), "left_anti")
        self._store(own, 0)

    def repeated(self) -> DataFrame:
        """``h1, h2, docs, last`` of the keys in at least ``min_docs`` documents; ``docs`` may be too low beyond that."""
        return self._merged([name for level in self.levels for name in level]).filter(F.col("docs") >= self.min_docs)


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def without_repeated_lines(docs: DataFrame, min_docs: int = MIN_DOCS, min_chars: int = MIN_CHARS,
                           batches: int = BATCHES) -> DataFrame:
    """``doc_id, text, n_lines, n_dropped``: every row of ``docs`` without the lines that many share.

    A line of at least ``min_chars`` characters that stands in ``min_docs`` documents or more stays
    only in the document of the largest id that holds it, there as often as it stands. Lines end at
    ``\\n``; a null or empty text is one empty line. Rows that repeat both id and text count as one
    document. A null id is smaller than any other.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "repeated-lines")
    # Batches are alike, so a key's count in any of them tells how common it is.
    batch = F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(batches)).cast("int")
    line_keys(docs, min_chars).withColumn("batch", batch).write.partitionBy("batch").parquet(f"{folder}/lines")
    lines = spark.read.schema("doc_id long, text_hash long, pos int, h1 long, h2 long, batch int").parquet(f"{folder}/lines")
    with LineRuns(spark, f"{folder}/runs", min_docs) as known:
        for k in range(batches):
            known.add(lines.filter(F.col("batch") == k))
        repeated = _stored(known.repeated(), f"{folder}/repeated")

    total = repeated.agg(F.sum("docs")).first()[0] or 0
    is_large = F.col("docs") * LARGE_SHARE >= total
    large = F.broadcast(repeated.filter(is_large))  # LARGE_SHARE keys at most
    found = lines.join(large, KEY).unionByName(lines.join(large, KEY, "left_anti").join(repeated.filter(~is_large), KEY))
    gone = (found.filter(~F.col("doc_id").eqNullSafe(F.col("last"))).groupBy("doc_id", "text_hash")
            .agg(F.sort_array(F.collect_set("pos")).alias("gone")))
    gone = gone.select(F.col("doc_id").alias("gone_id"), F.col("text_hash").alias("gone_hash"), "gone")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), _text().alias("text"))
    rows = rows.join(gone, F.col("doc_id").eqNullSafe(F.col("gone_id")) & (F.xxhash64("text") == F.col("gone_hash")), "left")
    n_lines = F.octet_length("text") - F.octet_length(F.replace("text", F.lit("\n"), F.lit(""))) + 1
    rows = rows.withColumn("lines", F.when(F.col("gone").isNotNull(), F.split("text", "\n")))
    # The stretches of lines between two that go, joined again; ``gone`` is in order.
    kept = F.expr(r"""array_join(flatten(transform(sequence(0, size(gone)), k -> slice(
        lines, if(k = 0, 1, gone[k - 1] + 2),
        if(k = size(gone), size(lines), gone[k]) - if(k = 0, 0, gone[k - 1] + 1)))), '\n')""")
    return rows.select("doc_id", F.when(F.col("gone").isNull(), F.col("text")).otherwise(kept).alias("text"),
                       n_lines.cast("long").alias("n_lines"), F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("n_dropped"))
