"""Small metadata files beside the data that Spark writes.

They go through the file system that Spark itself takes for a location, so
that any scheme Spark can write to works, and a path without a scheme lands
where Spark puts the data. Commit records are tiny and need no Spark job.
"""

from __future__ import annotations

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Write ``text`` to the new file ``location``, which appears only when complete."""
    fs, path = _resolve(spark, location)
    partial = path.suffix(".partial")
    out = fs.create(partial, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(partial, path):
        raise OSError(f"could not write {location}")


def read_texts(spark: SparkSession, location: str, suffix: str) -> list[str]:
    """Contents of every file under ``location`` (recursively) ending in ``suffix``."""
    fs, path = _resolve(spark, location)
    if not fs.exists(path):
        return []
    out, files = [], fs.listFiles(path, True)
    while files.hasNext():
        file = files.next().getPath()
        if file.getName().endswith(suffix):
            source = fs.open(file)
            try:
                out.append(bytes(source.readAllBytes()).decode("utf-8"))
            finally:
                source.close()
    return out
