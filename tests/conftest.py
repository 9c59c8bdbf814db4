"""Shared fixtures: one local Spark session, the test data folder, a small catalogue."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from graphweave.sources.catalog import SCHEMAS, catalog_from_frames


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("graphweave-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="graphweave-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch(tmp_path) -> str:
    return str(tmp_path)


T0 = dt.datetime(2010, 1, 1, tzinfo=dt.timezone.utc)

# A small hand-made catalogue; every row is invented for the tests. Columns
# follow the declared schemas; the comments say what each odd row exercises.
ARTIST = [
    (1, "Ada", "Ada", 1980, 1, 2, ""), (2, "Bo", "Bo", 1989, 4, None, ""),
    (3, "Cy", "Cy", 1990, None, None, ""), (4, "Di", "Di", 1985, 3, None, "unlabelled type"),
    (5, "Ada", "Ada", None, 1, 1, "namesake"), (6, "Eko", "Eko", 1979, 1, 1, ""),
    (10, "Förge", "Forge", 1981, 2, None, ""), (11, "Pulse", "Pulse", 1990, 5, None, ""),
    (12, "Hum", "Hum", None, 6, None, ""), (13, "Lone", "Lone", 1970, 2, None, "no inbound link"),
]
LINKS = [
    (1, 10, "", ""), (1, 10, "", ""),  # an exact repeat
    (1, 10, "", "The Förge"),  # a second credit for the same pair
    (2, 10, "", ""), (2, 11, "", ""), (3, 12, "", ""), (4, 10, "", ""), (1, 2, "", ""),
    (13, 11, "", ""), (99, 10, "", ""),  # 99 is no performer
]
TAG = [(100, "heavy metal", 30000), (101, "electro", 20000), (102, "Metal", 20000),
       (103, "folk", 10000)]  # 10000 is not above the popularity threshold
ARTIST_TAG = [
    (1, 101, 3), (1, 103, 9), (2, 101, 2), (2, 102, 2), (3, 101, 5), (3, 102, 1),
    (6, 100, 5), (6, 101, 5), (6, 102, 1), (10, 100, 4), (10, 101, 4), (11, 101, 1), (12, 102, 1),
]
ANNOTATION = [(1, "x"), (2, "y"), (3, None)]
ARTIST_ANNOTATION = [(1, 1), (1, 2), (2, 3), (3, 1), (10, 2)]
ARTIST_CREDIT = [(50, "Pulse & Cy", 2, 7), (51, "Ada", 1, 1), (52, "Ada & Eko", 2, 2)]
CREDIT_NAMES = [(50, 0, 11, "Pulse", " & "), (50, 1, 3, "Cy", ""), (51, 0, 1, "Ada", ""),
                (52, 0, 1, "Ada", " & "), (52, 1, 6, "Eko", "")]
RELEASES = [(1, "Split", 50, "0012", 1, 1), (2, "Solo", 51, None, 1, 1),
            (3, "Lost", 52, None, None, 1)]  # no status: not a node
RELEASE_STATUS = [(1, "Official")]
LANGUAGES = [(1, "English")]


def fixture_frames(spark) -> dict:
    def df(name, rows, extra=()):
        return spark.createDataFrame([tuple(r) + tuple(extra) for r in rows], SCHEMAS[name])

    return {
        "artist": df("artist", ARTIST, (T0,)),
        "l_artist_artist": df("l_artist_artist", LINKS, (T0,)),
        "tag": df("tag", TAG),
        "artist_tag": df("artist_tag", ARTIST_TAG),
        "annotation": df("annotation", ANNOTATION),
        "artist_annotation": df("artist_annotation", ARTIST_ANNOTATION),
        "artist_credit": df("artist_credit", ARTIST_CREDIT),
        "artist_credit_name": df("artist_credit_name", CREDIT_NAMES),
        "releases": df("releases", RELEASES, (T0,)),
        "release_status": df("release_status", RELEASE_STATUS),
        "languages": df("languages", LANGUAGES),
    }


@pytest.fixture(scope="session")
def small_catalog(spark):
    return catalog_from_frames(fixture_frames(spark))
