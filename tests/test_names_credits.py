"""Names of performers, names found in notes, and credits for outside tracks."""

from __future__ import annotations

import datetime as dt
import os
import unicodedata
from collections import defaultdict

import pytest

from compare import diff, duck
from graphweave.jobs.common import catalog
from graphweave.plans import names
from graphweave.plans.credits import CREDIT_TRACKS_SQL, credit_tracks
from graphweave.sources.catalog import SCHEMAS, read_track_feed

T0 = dt.datetime(2010, 1, 1, tzinfo=dt.timezone.utc)


def search_key(text):
    plain = "".join(c for c in unicodedata.normalize("NFKD", text) if unicodedata.category(c) != "Mn")
    return " ".join(plain.lower().split())


def words(text):
    return "".join(c.lower() if unicodedata.category(c)[0] in "LMN" else " " for c in text).split()


def index_by_hand(cat):
    said = {(r.id, n, None) for r in cat.artist.collect() for n in (r.name, r.sort_name)}
    for r in cat.l_artist_artist.collect():
        said |= {(r.entity0, r.entity0_credit, None), (r.entity1, r.entity1_credit, None)}
    said |= {(r.artist, r.name, r.artist_credit) for r in cat.artist_credit_name.collect()}
    credits = defaultdict(set)
    for key, name, credit in said:
        if name is not None and search_key(name):
            credits[key, search_key(name)] |= {credit} - {None}
    nodes = {r.iddb: r for r in names.performers(cat).collect()}
    return sorted((key, nodes[i].id, nodes[i].name, len(c)) for (i, key), c in credits.items() if i in nodes)


def mentions_by_hand(cat):
    nodes = names.performers(cat).collect()
    own = {r.iddb: (r.id, tuple(words(r.name))) for r in nodes}
    bearers = defaultdict(list)
    for node, name in own.values():
        if name:
            bearers[name].append(node)
    texts = {r.id: words(r.text) for r in cat.annotation.collect() if r.text is not None}
    out = defaultdict(int)
    for artist, note in {(r.artist, r.annotation) for r in cat.artist_annotation.collect()}:
        if artist in own and note in texts:
            text = texts[note]
            runs = {tuple(text[i:i + n]) for n in {len(b) for b in bearers} for i in range(len(text) - n + 1)}
            for name in runs & set(bearers) - {own[artist][1]}:
                out[own[artist][0], name] += 1
    return sorted((node, " ".join(name), len(bearers[name]), bearers[name][0] if len(bearers[name]) == 1 else None, n)
                  for (node, name), n in out.items())


def rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("part", ["sf0.001", "odd"])
def test_catalogue(spark, data_dir, part, scratch):
    folder = os.path.join(data_dir, part)
    cat = catalog(spark, folder)
    assert rows(names.name_index(cat)) == index_by_hand(cat)
    assert [r[:3] + (r[3] or "",) + r[4:] for r in map(tuple, sorted(names.mentions(cat).collect(), key=lambda r: (r.id, r.mention)))] == [
        r[:3] + (r[3] or "",) + r[4:] for r in mentions_by_hand(cat)]
    feed = read_track_feed(spark, folder)
    tracks, extended = credit_tracks(cat, feed, f"{scratch}/first")
    assert diff(tracks, duck(folder), CREDIT_TRACKS_SQL) is None
    given = {r.track_id: r.artist_credit for r in spark.read.parquet(f"{scratch}/first/track_credits").collect()}
    performers = defaultdict(set)
    for r in extended.artist_credit_name.collect():
        performers[r.artist_credit].add(r.artist)
    for r in tracks.collect():
        assert set(r.performers) == performers[given[r.track_id]]
    again, unchanged = credit_tracks(extended, feed, f"{scratch}/second")
    assert {r.track_id: r.artist_credit for r in again.collect()} == given
    assert unchanged.artist_credit.count() == extended.artist_credit.count()


def with_rows(spark, cat, **tables):
    """The small catalogue with some tables extended by made-up rows."""
    return cat.replace(**{t: getattr(cat, t).unionAll(spark.createDataFrame(r, SCHEMAS[t])) for t, r in tables.items()})


def test_search_keys(spark, small_catalog):
    cat = with_rows(spark, small_catalog, artist=[(20, "Kåmor  Vel", "　", None, 1, 1, "", T0)],
                    artist_credit_name=[(60, 0, 20, "KAMOR VEL ", ""), (61, 0, 20, "kamor\tvel", ""), (61, 1, 20, "Søl", "")])
    got = {(r.search_key, r.credits) for r in names.name_index(cat).filter("id = 'Artist:20'").collect()}
    assert got == {("kamor vel", 2), ("søl", 1)}


def test_mentions(spark, small_catalog):
    cat = with_rows(spark, small_catalog, artist=[(20, "Ada Bo!", "", None, 1, 1, "", T0), (21, "?", "", None, 1, 1, "", T0)],
                    annotation=[(9, "With ADA-bo, not adabo; förge? "), (10, ""), (11, "Hum hum")],
                    artist_annotation=[(20, 9), (21, 9), (21, 10), (12, 11), (21, 11)])
    got = {tuple(r) for r in names.mentions(cat).collect()}
    both = {("ada", 2, None, 1), ("bo", 1, "Artist:2", 1), ("förge", 1, "Band:10", 1)}
    assert got == {("Artist:20", *m) for m in both} | {("Artist:21", *m) for m in both | {("ada bo", 1, "Artist:20", 1), ("hum", 1, "Band:12", 1)}}


def test_new_credits(spark, small_catalog, scratch):
    cat = with_rows(spark, small_catalog, artist_credit_name=[(70, 0, 2, "Bo", "")])  # a name under no credit
    feed = spark.createDataFrame([("a", 11, T0), ("a", 3, T0), ("a", 3, T0), ("b", 2, T0), ("B", 2, T0), ("c", 99, T0), ("c", 2, T0), (None, 5, T0)],
                                 SCHEMAS["r_track_artist"])
    tracks, extended = credit_tracks(cat, feed, scratch)
    assert rows(tracks.filter("artist_credit is not null")) == [("a", [3, 11], 50, 1)]
    new = rows(extended.artist_credit.filter("id > 70").select("name", "artist_count", "ref_count"))
    assert new == [("Bo", 1, 2), ("Bo & [unknown]", 2, 1)]


def test_long_notes_stay_distributed(spark, small_catalog):
    # Made-up notes, small beside their runs of words, which no task or driver may have to hold all at once.
    notes = [(i, " ".join(f"w{i}x{k}" for k in range(4000)) + " the förge") for i in range(20)]
    cat = small_catalog.replace(annotation=spark.createDataFrame(notes, SCHEMAS["annotation"]),
                                artist_annotation=spark.createDataFrame([(1, i) for i in range(20)], SCHEMAS["artist_annotation"]))
    spark.conf.set("spark.sql.maxBroadcastTableSize", "2m")
    try:
        assert rows(names.mentions(cat)) == [("Artist:1", "förge", 1, "Band:10", 20)]
    finally:
        spark.conf.unset("spark.sql.maxBroadcastTableSize")
