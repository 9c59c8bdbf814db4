"""Stored graphs: round trips, reruns, resumes, exports, merges and the track stream."""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from graphweave.functions.indexing import with_stored_index
from graphweave.jobs import storage
from graphweave.plans import feed, maintenance, music, spec, store, versions
from graphweave.sources.catalog import SCHEMAS
from graphweave.streaming.track_feed import STATE_PARTITIONS, run_daily_counts


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_round_trip_keeps_rows_types_and_empty_text(spark, small_catalog, scratch):
    g = music.music_graph(small_catalog)
    stored = music.store_music_graph(small_catalog, f"{scratch}/g")
    for label, df in g.nodes.items():
        types = [(f.name, f.dataType) for f in df.schema]
        assert [(f.name, f.dataType) for f in stored.nodes[label].schema] == types
        assert _rows(stored.nodes[label]) == _rows(df)
    comments = [r.comment for r in stored.edges_between("Artist", "Band").collect()]
    assert "" in comments and None not in comments


def test_rerun_needs_overwrite_and_never_appends(spark, small_catalog, scratch):
    root = f"{scratch}/g"
    music.store_music_graph(small_catalog, root)
    with pytest.raises(FileExistsError):
        music.store_music_graph(small_catalog, root)
    again = music.store_music_graph(small_catalog, root, mode="overwrite")
    assert again.vertices().count() == 9 and again.edges().count() == 7


def test_resume_replaces_half_written_dataset(spark, small_catalog, scratch):
    root = f"{scratch}/g"
    g = music.music_graph(small_catalog)
    items = store.graph_datasets(g)
    build = store.begin_build(spark, root)
    build.write(items[:1])
    name, df, _ = items[3]
    df.limit(1).write.parquet(f"{root}/{name}/0000000000000-stopped")  # never committed
    assert store.commits(spark, root) == {}  # nothing can be read yet
    first_commit = build.done[items[0][0]].attempt
    out = music.store_music_graph(small_catalog, root, resume=True)
    assert store.commits(spark, root)[items[0][0]].attempt == first_commit
    assert out.vertices().count() == 9 and out.edges().count() == 7
    again = music.store_music_graph(small_catalog, root, resume=True)
    assert again.edges().count() == 7


def _dangling(g):
    ids = g.vertices().select("id")
    e = g.edges()
    return sum(e.join(ids, e[end] == ids["id"], "left_anti").count() for end in ("src", "dst"))


def test_stopped_overwrite_stays_unread_until_resumed(spark, small_catalog, scratch):
    root = f"{scratch}/g"
    music.store_music_graph(small_catalog, root)
    fewer = small_catalog.replace(artist=small_catalog.artist.filter("id <> 1"))
    items = store.graph_datasets(music.music_graph(fewer))
    store.begin_build(spark, root, "overwrite").write([i for i in items if i[0].startswith("node__")])
    assert store.load_graph(spark, root).vertices().count() == 9
    out = music.store_music_graph(fewer, root, resume=True)
    assert _dangling(out) == 0
    columns = ["src", "dst", "type", "comment", "refcount"]
    assert _rows(out.edges().select(columns)) == _rows(music.music_graph(fewer).edges().select(columns))


def test_stopped_delete_leaves_the_graph_whole(spark, small_catalog, scratch):
    root = f"{scratch}/g"
    g = music.store_music_graph(small_catalog, root)
    remaining, _ = maintenance.detach_delete(g, 4)
    store.begin_build(spark, root, "overwrite").write(store.graph_datasets(remaining)[:2])
    seen = store.load_graph(spark, root)
    assert seen.vertices().count() == 9 and _dangling(seen) == 0


def test_wiped_graph_is_empty_and_takes_a_new_build(spark, small_catalog, scratch):
    root = f"{scratch}/g"
    music.store_music_graph(small_catalog, root)
    store.wipe(spark, root)
    assert all(r.rows == 0 and not r.unresolved for r in store.stored_report(spark, root).collect())
    assert music.store_music_graph(small_catalog, root).edges().count() == 7


def test_store_goes_where_spark_resolves_the_path(spark, small_catalog, scratch):
    # A scheme that only Hadoop's file systems know, mounted on the scratch folder.
    mount = "fs.viewfs.mounttable.scratch.link./in"
    spark.conf.set(mount, f"file://{scratch}")
    try:
        out = music.store_music_graph(small_catalog, "viewfs://scratch/in/g")
        assert out.vertices().count() == 9
        assert os.path.isdir(f"{scratch}/g/_commits")
    finally:
        spark.conf.unset(mount)


def test_spec_takes_rows_from_any_source(spark):
    asked = []

    def source(sql):
        asked.append(sql)
        return spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string")

    one = {"nodes": [{"label": "X", "sql": "rows of x", "metadata": ["iddb", "name"]}]}
    g = spec.build_graph(spark, one, source=source)
    assert asked == ["rows of x"] and g.vertices().count() == 2


def test_rows_are_numbered_in_stored_order(spark, scratch):
    # Spark reads the larger, later file first.
    spark.range(3).coalesce(1).write.parquet(f"{scratch}/t/p=1")
    spark.range(3, 50000).coalesce(1).write.parquet(f"{scratch}/t/p=2")
    numbered = with_stored_index(spark.read.parquet(f"{scratch}/t"), "n")
    assert numbered.filter("n <> id").count() == 0 and numbered.count() == 50000


def test_spec_graph_equals_default_graph(spark, small_catalog):
    from graphweave.jobs.storage import MUSIC_SPEC, register_catalogue_views

    register_catalogue_views(small_catalog)
    g = spec.build_graph(spark, MUSIC_SPEC)
    d = music.music_graph(small_catalog)
    assert _rows(g.vertices()) == _rows(d.vertices())
    assert _rows(g.edges()) == _rows(d.edges())


def test_spec_rejects_name_count_mismatch(spark):
    bad = {"nodes": [{"label": "X", "sql": "SELECT 1 AS a, 2 AS b", "metadata": ["iddb"]}]}
    with pytest.raises(ValueError):
        spec.build_graph(spark, bad)
    loose = spec.build_graph(spark, bad, compat=True)
    assert loose.nodes["X"].columns == ["id", "label", "iddb"]


def test_export_sends_every_row_once(spark, small_catalog, scratch):
    g = music.store_music_graph(small_catalog, f"{scratch}/g")
    os.mkdir(f"{scratch}/sent")

    def sink(name, batch, rows):
        rows.to_parquet(f"{scratch}/sent/{name}-{batch}.parquet")

    report = maintenance.export_batches(g.nodes["Artist"], "Artist", sink, 2).collect()
    assert sorted((r.batch, r.rows) for r in report) == [(0, 2), (1, 2), (2, 1)]
    files = maintenance.export_files(g.nodes["Artist"], "Artist", f"{scratch}/out", 2)
    assert _rows(files) == _rows(spark.createDataFrame(report))
    assert sorted(r.iddb for r in spark.read.parquet(f"{scratch}/out/Artist").collect()) == [1, 2, 3, 5, 6]
    sent = pd.concat([pd.read_parquet(f"{scratch}/sent/{f}") for f in os.listdir(f"{scratch}/sent")])
    assert sorted(sent["iddb"]) == [1, 2, 3, 5, 6]
    with pytest.raises(ValueError):
        maintenance.export_batches(g.nodes["Artist"], "Artist", sink, 0)


def test_wipe_rounds(spark, small_catalog, scratch):
    g = music.music_graph(small_catalog)
    rows = maintenance.wipe_rounds(g, f"{scratch}/rank", 4).orderBy("round").collect()
    assert [r.deleted_nodes for r in rows] == [4, 4, 1]
    assert rows[-1].remaining_edges == 0
    after, _ = maintenance.detach_delete(g, 4)
    assert rows[0].remaining_edges == after.edges().count()


def _feed(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["r_track_artist"])


def test_merge_is_split_invariant_and_replay_safe(spark, scratch):
    t = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [("a", 1, t), ("a", 1, t + dt.timedelta(days=2)), ("b", 2, t), (None, 2, t),
            ("a", 1, t), ("A", 1, t - dt.timedelta(days=1))]  # 'A' and 'a' are different tracks
    whole = _rows(feed.merge_feed(spark, _feed(spark, rows), f"{scratch}/m1"))
    assert len(whole) == 3
    for k, n in enumerate((2, 3, 6)):  # the same feed, longer each time
        grown = _feed(spark, rows[:n]).coalesce(1)
        split = _rows(feed.merge_feed(spark, grown, f"{scratch}/m2"))
        assert split == _rows(feed.merge_feed(spark, grown, f"{scratch}/m2"))  # again changes nothing
        assert split == _rows(feed.merge_feed(spark, grown, f"{scratch}/whole-{k}"))
    assert split == whole
    # Single batches, and the rest of a feed after them.
    batch = _feed(spark, [("b", 2, t)])
    assert feed.merge_batch(spark, f"{scratch}/m2", batch, "late") is True
    after = _rows(feed.read_merged(spark, f"{scratch}/m2"))
    assert after != split
    assert feed.merge_batch(spark, f"{scratch}/m2", batch, "late") is False
    assert _rows(feed.merge_feed(spark, _feed(spark, rows).coalesce(1), f"{scratch}/m2")) == after


def test_import_quarantines_and_collapses_repeats(spark, small_catalog, scratch):
    t = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [("a", 1, t), ("a", 1, t), (None, 1, t), ("b", 77, t), (None, 77, t)]
    clean = feed.import_track_credits(spark, _feed(spark, rows), small_catalog.artist, scratch)
    assert _rows(clean.select("track_id", "artist")) == [("a", 1)]
    q = store.read_dataset(spark, scratch, feed.QUARANTINE)
    assert sorted(r.reason for r in q.collect()) == ["null_track", "null_track", "unknown_artist"]


def test_stream_counts_late_rows_and_restarts(spark, scratch):
    t = dt.datetime(2024, 3, 10, 12, tzinfo=dt.timezone.utc)
    early = [("a", 1, t), ("b", 1, t), ("a", 2, t + dt.timedelta(days=1))]
    late = [("c", 1, t - dt.timedelta(days=20)), ("a", 1, t + dt.timedelta(days=1))]  # 20 days late
    closing = [(None, 1, t + dt.timedelta(days=90))]  # moves the watermark past every real day
    landing, sink, ckpt = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt"
    _feed(spark, early).coalesce(1).write.parquet(f"{landing}/c1")
    first = run_daily_counts(spark, f"{landing}/*", sink, ckpt)
    assert first.count() == 0  # nothing is final yet
    _feed(spark, late).coalesce(1).write.parquet(f"{landing}/c2")
    _feed(spark, closing).coalesce(1).write.parquet(f"{landing}/c3")
    out = run_daily_counts(spark, f"{landing}/*", sink, ckpt)
    got = {(str(r.day), r.rows, r.tracks) for r in out.collect()}
    assert got == {("2024-02-19", 1, 1), ("2024-03-10", 2, 2), ("2024-03-11", 2, 1)}
    again = run_daily_counts(spark, f"{landing}/*", sink, ckpt)
    assert again.count() == 3


def test_stream_state_does_not_follow_the_shuffle_partitions(spark, scratch):
    t = dt.datetime(2024, 3, 10, 12, tzinfo=dt.timezone.utc)
    _feed(spark, [("a", 1, t), (None, 1, t + dt.timedelta(days=90))]).coalesce(1).write.parquet(f"{scratch}/in/c1")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 40)
    try:
        out = run_daily_counts(spark, f"{scratch}/in/*", f"{scratch}/out", f"{scratch}/ckpt")
        assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert [(str(r.day), r.rows, r.tracks) for r in out.collect()] == [("2024-03-10", 1, 1)]
    assert sum(x.isdigit() for x in os.listdir(f"{scratch}/ckpt/state/0")) == STATE_PARTITIONS


def test_approximate_counts_within_bound(spark, data_dir):
    from graphweave.operators import tracks

    feed_df = spark.read.schema(SCHEMAS["r_track_artist"]).parquet(f"{data_dir}/sf0.01/r_track_artist.parquet")
    exact = feed_df.agg(F.count_distinct("track_id")).first()[0]
    est = tracks.approx_distinct_tracks(feed_df).first()[0]
    assert abs(est - exact) <= 0.05 * exact
    per = tracks.approx_tracks_per_artist(feed_df).join(
        tracks.distinct_tracks_per_artist(feed_df).withColumnRenamed("tracks", "exact"), "artist")
    worst = per.select(F.max(F.abs(F.col("tracks") - F.col("exact")) / F.greatest(F.col("exact"), F.lit(1))))
    assert worst.first()[0] <= 0.05
    none = spark.createDataFrame([(None, 1, None)], SCHEMAS["r_track_artist"])
    assert [tuple(r) for r in tracks.approx_tracks_per_artist(none).collect()] == [(1, 0.0)]


def _tables(g):
    return {name: _rows(df) for name, df, _ in store.graph_datasets(g)}


def test_refresh_reports_changes_and_equals_a_full_build(spark, small_catalog, scratch):
    """The earlier catalogue is made up: one performer is missing, one was another, one went since."""
    cat = small_catalog
    earlier = cat.replace(
        artist=cat.artist.filter("id != 6").withColumn("name", F.when(F.col("id") == 2, "Beau").otherwise(F.col("name"))).unionAll(
            cat.artist.filter("id = 1").withColumn("id", F.lit(70).cast("long"))),
        l_artist_artist=cat.l_artist_artist.filter("entity1 != 12"))
    music.store_music_graph(earlier, scratch)
    got = {r.name: tuple(r)[2:] for r in versions.refresh_music_graph(spark, scratch, cat).collect()}
    assert got == {"Artist": (1, 1, 1, 3), "Band": (1, 0, 0, 2), "Release": (0, 0, 0, 1), "PartOf:Artist->Band": (1, 0, 0, 4),
                   "CollaborateTo:Artist->Release": (0, 0, 0, 1), "CollaborateTo:Band->Release": (0, 0, 0, 1)}
    full = music.store_music_graph(cat, f"{scratch}/full")
    assert _tables(store.load_graph(spark, scratch)) == _tables(full)
    again = versions.refresh_music_graph(spark, scratch, cat).collect()
    assert all((r.added, r.removed, r.changed) == (0, 0, 0) for r in again)


def test_added_tracks_leave_the_rest_alone(spark, small_catalog, scratch):
    t = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    feed_rows = _feed(spark, [(x, a, t) for x, a in [("a", 1), ("a", 10), ("a", 10), ("A", 1), ("b", 98), ("b", 99), (None, 1), (None, 2), ("c", 4), ("c", 3)]])
    before = _tables(music.store_music_graph(small_catalog, scratch))
    for _ in range(2):
        g = versions.add_tracks(spark, scratch, feed_rows)
        after = _tables(g)
        assert {k: after[k] for k in before} == before
        assert sorted(tuple(r)[1:] for r in versions.track_performers(g).collect()) == [
            ("a", 2, ["Artist:1", "Band:10"]), ("b", 2, []), ("c", 2, ["Artist:3"])]


def test_each_sql_text_is_sent_once(spark, small_catalog, scratch):
    storage.register_catalogue_views(small_catalog)
    sent = []

    def source(sql):
        sent.append(sql)
        return spark.sql(sql)

    report = spec.import_graph(spark, storage.MUSIC_SPEC, scratch, source).orderBy("position").collect()
    assert len(sent) == len(set(sent)) == 5  # both kinds of collaboration share a text
    assert [r.stored for r in report[:3]] == [r.fetched for r in report[:3]] and all(r.stored <= r.fetched for r in report)
    want = _tables(music.store_music_graph(small_catalog, f"{scratch}/full"))
    got = _tables(store.load_graph(spark, scratch))
    assert {k: v for k, v in got.items() if k != "unresolved"} == {k: v for k, v in want.items() if k != "unresolved"}


def test_graph_is_delivered_to_the_callers_sink(spark, data_dir, scratch):
    def sink(name, batch, rows):
        rows.to_parquet(f"{scratch}/{store.dataset_name(name)}-{batch}.parquet")

    report = storage.export_graph_batches(spark, os.path.join(data_dir, "sf0.001"), sink).collect()
    assert report
    for r in report:
        assert len(pd.read_parquet(f"{scratch}/{store.dataset_name(r.name)}-{r.batch}.parquet")) == r.rows


def test_repeats_in_the_feed_are_sought_after_the_shuffle(spark):
    rows = [("a", 1, None)] * 3 + [("b", 1, None), (None, 1, None), ("c", 9, None), ("c", None, None)]
    table = spark.createDataFrame(rows, SCHEMAS["r_track_artist"])
    artist = spark.createDataFrame([(1,), (1,)], "id long")
    classified = feed.classify_feed(table, feed.unknown_performers(table, artist))
    assert sorted(r.reason or "" for r in classified.collect()) == [""] * 4 + ["null_track", "unknown_artist", "unknown_artist"]
    usable = feed.usable_rows(classified)
    assert sorted(r.track_id for r in usable.collect()) == ["a", "b"]
    operators = usable._jdf.queryExecution().sparkPlan().toString()
    assert "Aggregate" not in operators.split("REPARTITION_BY_COL")[1].split("Join")[0]
